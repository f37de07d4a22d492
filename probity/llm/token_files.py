"""Token-id files: ids of all documents one after another, with Elias-Fano encoded boundaries.

Documents are dealt to shards by ranges of doc_id and written in order. A shard has an ``.ids``
file (little-endian ids, 16 bits wide if the vocabulary allows, else 32) and an ``.idx`` file with
two rising sequences, the document ids and the documents' ends. Each takes about two bits a value
more than the logarithm of its mean gap, and a small table of counts lets any value be read alone.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probity.session import scratch_path

# Bytes of high bits counted together.
BLOCK = 64
# Words whose ids a worker remembers, about 250 bytes each. Further ones, mostly rare, are learned each
# time; after FORGET times as many of these the worker starts anew.
REMEMBERED, FORGET = 700_000, 5
# Bytes of text encoded at once, unless a single text is longer.
PIECE = 2**21


class RisingNumbers:
    """A non-decreasing sequence of non-negative numbers in Elias-Fano form."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, np.frombuffer(high, np.uint8)
        padded = np.pad(self.high, (0, -len(self.high) % BLOCK)).reshape(-1, BLOCK)
        self.before = np.cumsum(np.bitwise_count(padded).sum(axis=1, dtype=np.uint32), dtype=np.uint32)

    @classmethod
    def of(cls, values: np.ndarray) -> RisingNumbers:
        count, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (top // max(1, count)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + count + 1, np.uint8)
        high[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(bits.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def __getitem__(self, k: int) -> int:
        """The k-th value: find the block of its high bit, then the bit in the block."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        block = int(np.searchsorted(self.before, k, "right"))
        inside = k - (int(self.before[block - 1]) if block else 0)
        bits = np.unpackbits(self.high[block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        high = block * BLOCK * 8 + int(np.flatnonzero(bits)[inside]) - k
        first = k * self.low_bits
        part = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little") >> first % 8
        return high << self.low_bits | part & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count] - np.arange(self.count)
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (high << self.low_bits) + low

    def write(self, out: io.IOBase) -> None:
        out.write(struct.pack("<QBQQ", self.count, self.low_bits, len(self.low), len(self.high)) + self.low + self.high.tobytes())

    @classmethod
    def read(cls, source: io.IOBase) -> RisingNumbers:
        count, low_bits, low, high = struct.unpack("<QBQQ", source.read(25))
        return cls(count, low_bits, source.read(low), source.read(high))


# Kinds of bytes: blanks, letters, digits, other ASCII characters, apostrophes, parts of longer characters, last bytes of letters like é.
BLANK, LETTER, DIGIT, OTHER, APOSTROPHE, PART, LETTER_END = range(7)
KINDS = bytes(BLANK if k in b" \t\n\v\f\r" else PART if k > 127 else LETTER if chr(k).isalpha() else DIGIT if chr(k).isdigit()
              else APOSTROPHE if chr(k) == "'" else OTHER for k in range(256))
LOWER = bytes(range(256)).lower()


def _begins(before: int, kind: int) -> bool:
    """Whether a unit surely begins at a byte of this kind. After an apostrophe that depends on the letters: 's is one unit."""
    if before == BLANK:
        return kind != BLANK
    if kind in (BLANK, PART, LETTER_END):
        return False
    return (before == DIGIT or before in (LETTER, LETTER_END) and kind != LETTER or before == OTHER and kind in (LETTER, DIGIT)
            or before == APOSTROPHE and kind == DIGIT)


BEGINS = bytes(_begins(k // 8, k % 8) for k in range(256))


def units_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at blanks and between letters, digits and marks, with A-Z in lower case.

    Also the number of the first unit of each text, and the number of all units. Where a cut might
    change the ids, as next to accents that stand alone, the text stays in one piece.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar(" ", pa.large_string()))[0].as_buffer()
    data, raw = bytearray(joined), np.frombuffer(joined, np.uint8)
    kinds, lower = np.frombuffer(data.translate(KINDS), np.uint8), np.frombuffer(data.translate(LOWER), np.uint8)
    after = np.flatnonzero(raw == 0xC3) + 1
    kinds[after[(raw[after] != 0x97) & (raw[after] != 0xB7)]] = LETTER_END
    # An accent that follows may form one character with the small letter only, so that letter stays as it is.
    accented = np.flatnonzero(raw[1:] >= 0xCC)
    lower[accented] = raw[accented]
    pairs = kinds.copy()
    pairs[1:] += kinds[:-1] * 8
    begins = np.flatnonzero(np.frombuffer(pairs.tobytes().translate(BEGINS), np.uint8))
    shown = kinds != BLANK
    letters, places = lower[shown], np.cumsum(shown)[begins] - 1
    units = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(np.append(places, len(letters))), pa.py_buffer(letters)])
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return units, np.searchsorted(begins, np.concatenate(([0], text_ends)))


class WordTokenizer:
    """Encodes each distinct unit once, with a tokenizer that ignores case and never joins blanks, letters, digits and marks."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for w, i in self.tokenizer.get_vocab().items() if w.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Known words lie one after another in ``flat``; ``place`` says which one a word is."""
        self.place: dict[str, int] = {}
        self.not_kept = 0
        self.flat, self.starts, self.sizes = np.zeros(0, self.width), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _remember(self, words: list[str], ids: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        """Add words whose ids lie one after another, with the number of ids of each."""
        counts = np.concatenate([np.zeros(0, np.int64), *sizes])
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words)), strict=True))
        self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(counts) - counts))
        self.sizes = np.concatenate((self.sizes, counts))
        self.flat = np.concatenate([self.flat, *ids]).astype(self.width, copy=False)

    def _tokenize(self, words: list[str]) -> None:
        """Letters alone form one unit that ends in a word-end token, so many can be encoded as one text."""
        plain, rest = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        done, ids, sizes = [], [], []
        for start in range(0, len(plain), 200):
            group = plain[start:start + 200]
            found = np.array(self.tokenizer.encode(" ".join(group), add_special_tokens=False).ids, np.int64)
            ends = np.flatnonzero(self.ends[found])
            if len(ends) == len(group) and ends[-1] == len(found) - 1:
                done += group
                ids.append(found.astype(self.width))
                sizes.append(np.diff(ends, prepend=-1))
            else:
                rest += group
        for word, encoded in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False), strict=True):
            done.append(word)
            ids.append(np.array(encoded.ids, self.width))
            sizes.append(np.array([len(encoded.ids)]))
        self._remember(done, ids, sizes)

    def _ids(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words one after another, and where each word begins and the last ends."""
        lengths = self.sizes[places]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.flat[np.repeat(self.starts[places] - total[:-1], lengths) + np.arange(total[-1])], total

    def _keep_first_words(self) -> None:
        """Drop the words learned last that are too many."""
        extra = len(self.place) - REMEMBERED
        if extra > 0:
            for _ in range(extra):
                self.place.popitem()
            self.not_kept += extra
            self.flat = self.flat[:self.starts[REMEMBERED]]
            self.starts, self.sizes = self.starts[:REMEMBERED], self.sizes[:REMEMBERED]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and the number of ids of each text."""
        units, bounds = units_of(texts)
        found = units.dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False)
        if self.not_kept > FORGET * REMEMBERED:
            self._forget()
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = words[unknown].tolist()
            self._tokenize(new)
            places[unknown] = np.fromiter(map(self.place.__getitem__, new), np.int64, len(new))
        ids, total = self._ids(places[found.indices.to_numpy()])
        self._keep_first_words()
        return np.insert(ids, total[bounds[1:]], end), np.diff(total[bounds]) + 1


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One for all tasks of a worker process, so that words are not learned anew in each."""
    return WordTokenizer(path)


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Write one shard under a name of its own, so a repeated task never touches another's files."""
    encoder, (store, root) = _tokenizer(tokenizer), _files(folder)
    store.create_dir(root)
    name = f"{root}/{uuid.uuid4().hex}"
    ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    with store.open_output_stream(f"{name}.ids") as out:
        for whole in batches:
            size = np.cumsum(pc.binary_length(whole["text"]).fill_null(0).to_numpy(), dtype=np.int64)
            for start, stop in pairwise([0, *(np.flatnonzero(np.diff(size // PIECE)) + 1).tolist(), whole.num_rows]):
                batch = whole.slice(start, stop - start)
                tokens, lengths = encoder.encode(batch["text"], end)
                out.write(tokens.tobytes())
                ids.append(batch["doc_id"].to_numpy())
                sizes.append(lengths)
    docs, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
    if not len(docs):
        return
    with store.open_output_stream(f"{name}.idx") as out:
        out.write(struct.pack("<Bq", encoder.width.itemsize, int(docs[0])))
        RisingNumbers.of(docs - docs[0]).write(out)
        RisingNumbers.of(ends).write(out)
    yield pa.RecordBatch.from_pydict({"shard": [name], "first_doc": [int(docs[0])], "n_docs": [len(docs)], "n_ids": [int(ends[-1])]})


def write(docs: DataFrame, folder: str, tokenizer: str, end: int) -> DataFrame:
    """Write the documents' ids in ascending doc_id order; returns the list of shards in order.

    Columns: shard (path without suffix), first_doc, n_docs, n_ids, start (ids in the shards
    before). Null texts are empty; rows without doc_id are left out; repeated rows are written
    each; other columns are ignored; an empty table gives no shard. Only shards in the list count:
    a task that was run twice leaves a file that no list names.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        partial(_write_shard, folder=folder, tokenizer=tokenizer, end=end), "shard string, first_doc long, n_docs long, n_ids long")
    shards.write.parquet(f"{folder}/shards")
    listed = docs.sparkSession.read.schema(shards.schema).parquet(f"{folder}/shards")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return listed.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long"))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, name = _files(row["shard"])
            with store.open_input_stream(f"{name}.idx") as source:
                width, first = struct.unpack("<Bq", source.read(9))
                docs, ends = RisingNumbers.read(source).all() + first, RisingNumbers.read(source).all()
            starts = np.concatenate(([0], ends[:-1]))
            with store.open_input_stream(f"{name}.ids") as source:
                for a in range(0, len(docs), 1000):
                    sizes = (ends - starts)[a:a + 1000]
                    checks = [zlib.crc32(np.frombuffer(source.read(int(n) * width), f"<u{width}").astype("<u4").tobytes()) for n in sizes]
                    yield pa.RecordBatch.from_pydict({"doc_id": docs[a:a + 1000], "start": starts[a:a + 1000] + row["start"],
                                                      "n_tokens": sizes, "ids_crc32": pa.array(checks, pa.int64())})


def read_summary(shards: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens and ids_crc32 (of its ids as 32-bit numbers).

    The list of shards is small but what it names is not: a number of partitions keeps it from being merged.
    """
    return shards.select("shard", "start").repartition(max(1, shards.count()), "shard").mapInArrow(
        _read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of the file system that Spark finds it in, which tasks must use as well."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", store.makeQualified(path).toString())


def write_and_read(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Write the ids to the shared folder and return what the files hold per document."""
    spark = docs.sparkSession
    return read_summary(write(docs, _qualified(spark, scratch_path(spark, "token-files")), tokenizer, end))
