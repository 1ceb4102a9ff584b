"""Token ids as Parquet files that can be read in part.

One row per document, in ascending doc_id order, with the ids as a list
column. Ids repeat, so they are dictionary-encoded (16 bits for a vocabulary of
49,000); doc_id and n_tokens are delta-encoded. Row groups and pages have a
fixed size and page indexes, so reading one document or only the counts touches
a few pages.
"""

from __future__ import annotations

import codecs
import json
import re
import string
import struct
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterline.llm.batches import map_batches

WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",                    # delta encoding where no dictionary is used
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.page.row.count.limit": "2000",
}


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write a byte:
    itself for the printable ones of Latin-1, then U+0100 onwards in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


# Normalising and splitting under which the pieces between spaces can be encoded
# apart: lower case, any white space dropped, letters never joined with marks.
WORD_BY_WORD = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
)
CONTROL = "<|"             # how control strings begin, which keep their case
SIGNS = string.punctuation.replace("|", "")
LATIN = re.compile("[!-~ß-öø-ɏ]+").fullmatch      # ASCII and lower-case letters, no marks to combine
LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+").findall
KNOWN_WORDS = 300_000      # of up to LONG_WORD characters: about 70 MB
LONG_WORD = 40
SLICE_BYTES = 4 << 20      # texts encoded at once: long enough for words to repeat


def encodes_word_by_word(tokenizer) -> bool:
    """Whether a tokenizer's own settings are those of ``WORD_BY_WORD``."""
    parts = (tokenizer.normalizer, tokenizer.pre_tokenizer)
    added = tokenizer.get_added_tokens_decoder().values()
    return all(part and json.loads(part.__getstate__()) == wanted
               for part, wanted in zip(parts, WORD_BY_WORD)) \
        and all(token.content.startswith(CONTROL) and len(token.content.split()) == 1
                and not (token.lstrip or token.rstrip) for token in added)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def word_encoder(tokenizer, whole: Callable[[str], bytes]) -> Callable[[str], bytes]:
    """Function from a piece between spaces to its packed ids, for a tokenizer
    that works word by word.

    Latin pieces are split here, and their words go to the tokenizer's model
    directly; ``whole`` encodes all others. The words of a task are remembered
    with their ids.
    """
    model, known = tokenizer.model, {"": b""}
    letters = "".join(letter for _, letter in sorted(byte_letters().items()))

    def remember(word: str, ids: bytes) -> bytes:
        """Frequent words come early, so the first ones are remembered."""
        if len(known) < KNOWN_WORDS and len(word) <= LONG_WORD:
            known[word] = ids
        return ids

    def learn(word: str) -> bytes:
        written = codecs.charmap_decode(word.encode(), "strict", letters)[0]
        return remember(word, packed([token.id for token in model.tokenize(written)]))

    def encode(piece: str) -> bytes:
        if piece in known:
            return known[piece]
        lower = piece.lower()
        word = lower.rstrip(SIGNS)
        if word.isalpha() and (word.isascii() or LATIN(word)):      # most pieces: a word, then signs
            ids, signs = known.get(word) or learn(word), lower[len(word):]
            return ids + (known.get(signs) or learn(signs)) if signs else ids
        if CONTROL in piece or not LATIN(lower):
            return remember(piece, whole(piece))
        return b"".join([known.get(word) or learn(word) for word in LATIN_WORDS(lower)])

    return encode


def encode_pieces(pieces: pa.ListArray, encode: Callable[[str], bytes], end_id: int) -> pa.ListArray:
    """The ids of each list of pieces, closed by ``end_id``. ``encode`` gives a
    piece's packed ids and is called once for each different piece."""
    found = pieces.values.dictionary_encode()
    ids = [encode(piece) for piece in found.dictionary.to_numpy(zero_copy_only=False)]
    bounds = np.cumsum([0, *map(len, ids)]) // 4
    ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                   pa.array(np.frombuffer(b"".join(ids), "<i4"))).take(found.indices)
    bounds = ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
    return pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds), dtype=np.int32)),
                                    pa.array(np.insert(ids.values.to_numpy(), bounds[1:], end_id)))


def batch_encoder(tokenizer_file: str, end_id: int) -> Callable[[pa.Array], pa.ListArray]:
    """Function from a column of texts to their ids, each list closed by ``end_id``."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    whole = lambda text: packed(tokenizer.encode(text, add_special_tokens=False).ids)
    if encodes_word_by_word(tokenizer):
        split, encode = pc.ascii_split_whitespace, word_encoder(tokenizer, whole)
    else:
        split = lambda texts: pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
        encode = whole
    return lambda texts: encode_pieces(split(texts.fill_null("")), encode, end_id)


def encoder(tokenizer_file: str, end_id: int) -> Callable[[str | None], bytes]:
    """Function from a single text to its ids, closed by ``end_id``, as packed 32-bit integers."""
    encode = batch_encoder(tokenizer_file, end_id)
    return lambda text: encode(pa.array([text], pa.string())).values.to_numpy().tobytes()


def write_token_files(documents: DataFrame, tokenizer_file: str, out: str, end_id: int = 2) -> None:
    """Encode every whole text and write the files to the new folder ``out``.

    Null and empty texts give the end id alone. Repeated ids keep one row per
    input row; null ids come first. ``documents`` needs doc_id and text, other
    columns are ignored. ``tokenizer_file`` must exist on every executor.
    """
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))

    def start():
        encode = batch_encoder(tokenizer_file, end_id)

        def step(batch):
            tokens = encode(batch.column("text"))
            return {"doc_id": batch.column("doc_id"), "n_tokens": tokens.value_lengths(),
                    "tokens": tokens}
        return step

    # The text's hash spreads an id that is repeated very often over many files.
    order = ["doc_id", "_hash"]
    rows = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                             F.xxhash64("text").alias("_hash"))
            .repartitionByRange(n, *order).sortWithinPartitions(*order))
    (map_batches(rows, start, "doc_id bigint, n_tokens int, tokens array<int>", max_bytes=SLICE_BYTES)
     .write.options(**WRITER_OPTIONS).parquet(out))


def read_token_files(spark, folder: str) -> DataFrame:
    """doc_id, n_tokens, tokens, and the place of each row: file_name, row_index."""
    return spark.read.parquet(folder).select("doc_id", "n_tokens", "tokens",
                                             "_metadata.file_name", "_metadata.row_index")


def token_digests(spark, folder: str) -> DataFrame:
    """Per document, read back from the files: doc_id, start (ids in all rows
    before), n_tokens and the CRC-32 of its ids as little-endian unsigned
    32-bit integers."""
    def start():
        def step(batch):
            lists = batch.column("tokens")
            values = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            bounds = lists.offsets.to_numpy() * 4
            return {"doc_id": batch.column("doc_id"), "file_name": batch.column("file_name"),
                    "row_index": batch.column("row_index"),
                    "n_tokens": pa.array(np.diff(bounds) // 4).cast(pa.int64()),
                    "ids_crc32": [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]}
        return step

    digests = map_batches(read_token_files(spark, folder), start,
                          "doc_id bigint, file_name string, row_index bigint, n_tokens bigint, "
                          "ids_crc32 bigint")
    counts = read_token_files(spark, folder).select("file_name", "n_tokens")
    files = counts.groupBy("file_name").agg(F.sum("n_tokens").alias("file_tokens"))
    # One row per file. Names begin with the partition's number, so they follow the ids.
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_name", F.coalesce(F.sum("file_tokens").over(earlier),
                                                 F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file_name").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1)
    return (digests.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(files, "file_name")
            .select("doc_id", (F.col("before") + F.col("file_start")).alias("start"),
                    "n_tokens", "ids_crc32"))
