"""Count the tokens of documents without building their token ids.

A byte-level BPE tokenizer first cuts a text into pieces (roughly: words with their
leading space, numbers, runs of signs) and then encodes every piece by itself. So the
number of tokens of a text is a sum over its pieces, and every distinct piece needs to be
encoded only once in the whole corpus.

1. The distinct pieces of all texts are gathered with the number of documents that hold
   them, and encoded.
2. Documents are cut again. The commonest pieces, of which there are at most
   ``MAX_COMMON``, are looked up on the spot. That takes most pieces of a document, and
   all that occur often enough to be hot keys.
3. All others are joined to their counts by a shuffle and summed for each document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.session import run_dir

#: Pieces whose counts every task holds. A key has at most ``MAX_KEY`` characters, so they take a few MB.
MAX_COMMON = 1 << 16
MAX_KEY = 32
#: Distinct pieces a task holds before it passes them on.
MAX_HELD = 1 << 18

#: How byte-level BPE cuts texts into pieces.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Letters, digits and spaces differ between Unicode versions, but not among these characters.
_OTHER = re.compile("[^\x00-ɏ‐-⁞€]")


class Pieces:
    """Cuts texts into pieces and counts the tokens of pieces, as the tokenizer in a JSON text does."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t for t in self.tokenizer.get_added_tokens_decoder().values()]
        cutter = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer is not None or "ByteLevel" not in repr(cutter) or cutter.add_prefix_space or not cutter.use_regex:
            raise ValueError("only byte-level tokenizers without normalizer or prefix space are supported")
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        texts = sorted((t.content for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, texts))) if texts else None

    def cut(self, text: str) -> tuple[list[str], int]:
        """The pieces of a text, and how many added tokens stand between them."""
        if self.added is None or not self.added.search(text):
            return self._cut(text), 0
        parts = self.added.split(text)
        return [piece for part in parts for piece in self._cut(part)], len(parts) - 1

    def _cut(self, text: str) -> list[str]:
        if _OTHER.search(text) is None:
            return PIECE.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _pieces(tokenizer: str) -> Pieces:
    return Pieces(tokenizer)


def _key(piece: str) -> str:
    """The piece itself; for a long one, its digest."""
    return piece if len(piece) <= MAX_KEY else blake2b(piece.encode(), digest_size=MAX_KEY // 2).hexdigest()


def _distinct_pieces(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``piece``, ``docs``: every piece with the number of texts that hold it."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = _pieces(tokenizer), Counter()

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["piece", "docs"])

        for batch in batches:
            for text in batch.column(0):
                held.update(set(pieces.cut(text.as_py())[0]))
                if len(held) > MAX_HELD:
                    yield out()
                    held.clear()
        yield out()

    return (documents.where("text is not null").select("text").mapInArrow(gather, "piece string, docs long")
            .groupBy("piece").agg(F.sum("docs").alias("docs")))


def _counted(pieces: DataFrame, tokenizer: str) -> DataFrame:
    """``key``, ``tokens``, ``docs`` for every distinct piece."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.record_batch([pa.array(map(_key, texts), pa.string()), pa.array(_pieces(tokenizer).count(texts), pa.int64()),
                                   batch.column(1)], ["key", "tokens", "docs"])

    return pieces.mapInArrow(count, "key string, tokens long, docs long")


def _common(counted: DataFrame) -> dict[str, int]:
    """Tokens of the pieces that most documents hold, at most ``MAX_COMMON``."""
    level = F.floor(8 * F.log2("docs")).cast("int")
    room, least = MAX_COMMON, None
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    if least is None:
        return {}
    return {r["key"]: r["tokens"] for r in counted.where(level >= least).select("key", "tokens").toLocalIterator()}


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens``.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. Strings of its added
    tokens count as these tokens, no token is put around a text, and texts are never cut
    short. A null text counts as empty. Ids may be null or repeated.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    path = run_dir(documents.sparkSession, "piece-tokens")
    _counted(_distinct_pieces(documents, tokenizer), tokenizer).write.parquet(path)
    counted = documents.sparkSession.read.parquet(path)
    common = _common(counted)

    kind = pa.struct([("known", pa.int64()), ("keys", pa.list_(pa.string())), ("times", pa.list_(pa.int64()))])

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(tokenizer)
        for texts in batches:
            known, keys, times, ends = [], [], [], [0]
            for text in texts:
                held, total = pieces.cut(text.as_py() or "")
                for piece, n in Counter(held).items():
                    tokens = common.get(piece if len(piece) <= MAX_KEY else _key(piece))
                    if tokens is None:
                        keys.append(_key(piece))
                        times.append(n)
                    else:
                        total += n * tokens
                known.append(total)
                ends.append(len(keys))
            offsets = pa.array(ends, pa.int32())
            yield pa.StructArray.from_arrays([
                pa.array(known, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(keys, pa.string())),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], fields=list(kind))

    look_up = F.arrow_udf(look_up, "known long, keys array<string>, times array<long>")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                            look_up(F.col("text")).alias("found"))
    # Each document also has a row of its own, under a key that no piece has. It carries the sum so far.
    own = F.struct(F.concat(F.lit("\0"), F.col("row").cast("string")).alias("key"), F.col("found.known").alias("times"),
                   F.struct("doc_id", "n_bytes").alias("document"))
    none = F.lit(None).cast(rows.select(F.struct("doc_id", "n_bytes").alias("d")).schema["d"].dataType)
    others = F.transform(F.arrays_zip("found.keys", "found.times"), lambda x: F.struct(x["keys"].alias("key"), x["times"].alias("times"), none.alias("document")))
    parts = rows.select("row", F.explode(F.concat(F.array(own), others)).alias("part")).select("row", "part.*")
    summed = (parts.join(counted.select("key", "tokens"), "key", "left").groupBy("row")
              .agg(F.max("document").alias("document"), F.sum(F.col("times") * F.coalesce("tokens", F.lit(1))).alias("n_tokens")))
    return summed.select("document.*", "n_tokens")
