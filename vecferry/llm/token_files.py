"""Token ids as binary files of bit-plane or byte-plane blocks.

Ids are cut into blocks of fixed size.  A block is transposed so that equal bytes (or bits) of all
its ids lie together, and each plane is compressed by itself: the high planes of small ids shrink to
almost nothing.  A file holds the planes of its blocks, then an index of them and of its documents:

    plane 0 of block 0 | plane 1 of block 0 | ... | index | length of the index (8 bytes)

Documents lie in ascending doc_id order over all files.  Every task writes files of its own under
new names and reports them when they are complete; only reported files are read, so a task that is
lost and run again leaves at most an unused file behind.
"""

from __future__ import annotations

import io
import os
import string
import sys
import types
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vecferry.llm.tables import stored, table
from vecferry.session import new_run_dir

BLOCK_IDS = 1 << 16
HELD_WORDS = 400_000  # entries in a worker's word table before a new one is started; the last one stays at hand
MARKS = string.punctuation.replace("'", "")  # an apostrophe may belong to the letters around it
FILES = "file_no int, path string, n_docs bigint, n_ids bigint"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """A block of unsigned 32-bit ids as 4 byte planes or 32 bit planes, lowest first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1, bitorder="little").T
    return [plane.tobytes() for plane in np.ascontiguousarray(rows.T)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    rows = np.stack([np.frombuffer(p, dtype=np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n, bitorder="little"), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder that may be named like ``/x``, ``file:/x`` or ``hdfs://host/x``."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


class TokenFile:
    """Writes one file of id blocks."""

    def __init__(self, out, bits: bool):
        self.out, self.bits, self.press = out, bits, zstandard.ZstdCompressor(level=3)
        self.held, self.n_held, self.planes, self.counts = [], 0, [], []
        self.doc_ids, self.lengths = array("q"), array("q")
        self.no_id = array("b")

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(0 if doc_id is None else doc_id)
        self.no_id.append(doc_id is None)
        self.lengths.append(len(ids))
        self.held.append(ids)
        self.n_held += len(ids)
        if self.n_held >= BLOCK_IDS:
            ids = np.concatenate(self.held)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self._block(ids[start:start + BLOCK_IDS])
            self.held, self.n_held = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.press.compress(p) for p in to_planes(ids, self.bits)]
        self.out.write(b"".join(planes))
        self.planes.append([len(p) for p in planes])
        self.counts.append(len(ids))

    def close(self) -> int:
        """Writes the last block and the index; returns the number of ids."""
        if self.n_held:
            self._block(np.concatenate(self.held))
        index = io.BytesIO()
        for part in (self.planes, self.counts, self.doc_ids, self.no_id, self.lengths):
            np.save(index, np.array(part, dtype=np.int64))
        packed = self.press.compress(index.getvalue())
        self.out.write(packed + len(packed).to_bytes(8, "little"))
        self.out.close()
        return sum(self.counts)


def read_documents(fs: pafs.FileSystem, path: str) -> Iterator[tuple[int | None, int, int]]:
    """``doc_id, number of ids, crc32 of the ids`` for each document of a file, one block in memory at a time."""
    unpress = zstandard.ZstdDecompressor()
    with fs.open_input_file(path) as file:
        size = file.size()
        file.seek(size - 8)
        length = int.from_bytes(file.read(8), "little")
        file.seek(size - 8 - length)
        index = io.BytesIO(unpress.decompress(file.read(length)))
        planes, counts, doc_ids, no_id, lengths = (np.load(index) for _ in range(5))
        file.seek(0)
        block, at, blocks = np.empty(0, dtype="<u4"), 0, zip(planes.tolist(), counts.tolist())
        for doc_id, missing, n in zip(doc_ids.tolist(), no_id.tolist(), lengths.tolist()):
            crc, left = 0, n
            while left:
                if at == len(block):
                    sizes, count = next(blocks)
                    block, at = from_planes([unpress.decompress(file.read(s)) for s in sizes], count), 0
                part = block[at:at + left]
                crc, at, left = zlib.crc32(part.tobytes(), crc), at + len(part), left - len(part)
            yield None if missing else doc_id, n, crc


def worker_cache(name: str) -> dict:
    """A dict that lasts as long as this Python worker, over all the tasks it runs."""
    return sys.modules.setdefault(f"worker cache {name}", types.ModuleType(name)).__dict__


class WordEncoder:
    """Encodes texts word by word, each different word once.

    Right for byte-level tokenizers that lower-case, drop white space, compose accents and split letters
    from marks, so that no token and no rule reaches from one such part into the next.
    """

    def __init__(self, tokenizer, held: dict[str, dict[str, bytes]]):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = tokenizer
        # The same model for words whose other steps are known: they only lower the letters and spell out their bytes.
        self.plain = Tokenizer(tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256)}
        # Words met lately, and those met before the table was last full: frequent ones move back up.
        self.held = held
        held.setdefault("known", {})
        held.setdefault("older", {})

    def encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words made of lower-case letters up to U+00FF."""
        found = self.plain.encode(" ".join(words).translate(self.spelled), add_special_tokens=False)
        ids = np.array(found.ids, dtype=np.uint32).tobytes()
        ends = np.cumsum(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words))) * 4
        start = 0
        for end in ends.tolist():
            yield ids[start:end]
            start = end

    def learn(self, words: set[str]) -> None:
        known, older = self.held["known"], self.held["older"]
        letters, mixed, joined = set(), set(), []
        for word in words:
            if (ids := older.get(word)) is not None:
                known[word] = ids
                continue
            stem = word.rstrip(MARKS)
            if stem.isalpha() and (stem.isascii() or max(stem) <= "\xff"):
                low, marks = stem.lower(), word[len(stem):]
                if low not in known:
                    letters.add(low)
                if marks and marks not in known:
                    mixed.add(marks)
                if low != word:
                    joined.append((word, low, marks))
            else:
                mixed.add(word)
        if letters:
            letters = list(letters)
            known.update(zip(letters, self.encode_letters(letters)))
        if mixed:
            mixed = list(mixed)
            for part, found in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)):
                known[part] = array("I", found.ids).tobytes()
        for word, low, marks in joined:
            known[word] = known[low] + known[marks] if marks else known[low]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.held["known"]) > HELD_WORDS:
            self.held["older"], self.held["known"] = self.held["known"], {}
        known = self.held["known"]
        known[""] = b""
        texts = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*texts).difference(known))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.uint32) for words in texts]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, word_wise: bool = False,
                      bits: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files in a new shared folder; one row (``FILES``) for each file.

    ``word_wise`` encodes each different word once, for tokenizers like those of :class:`WordEncoder`.
    Every document ends with ``end_id``; null text is empty.  Rows without an id come first, repeated ids
    follow each other.  An empty table gives no files.
    """
    folder = new_run_dir(docs.sparkSession, "tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        words = WordEncoder(tokenizer, worker_cache(f"words of {zlib.crc32(definition.encode())}"))
        fs, root = open_folder(folder)
        part, out, n_docs = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            for start in range(0, len(batch), 128):
                some = batch.iloc[start:start + 128]
                texts = ["" if t is None else t for t in some["text"]]
                ids = words.encode(texts) if word_wise else [
                    np.array(e.ids, dtype=np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                if out is None:
                    fs.create_dir(root, recursive=True)
                    path = f"{root}/{part:06d}-{uuid.uuid4().hex}.tokens"
                    out = TokenFile(fs.open_output_stream(path), bits)
                for doc_id, found in zip(some["doc_id"], ids):
                    out.add(None if pd.isna(doc_id) else int(doc_id), np.append(found, np.uint32(end_id)))
                n_docs += len(some)
        if out is not None:
            yield pd.DataFrame({"file_no": [part], "path": [os.path.basename(path)], "n_docs": [n_docs], "n_ids": [out.close()]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInPandas(write, FILES), "token-files")
    return files.withColumn("path", F.concat(F.lit(folder + "/"), "path"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files alone.

    ``start`` is the number of ids in all documents before it.
    """
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                fs, inner = open_folder(path)
                found = pd.DataFrame(read_documents(fs, inner), columns=["doc_id", "n_tokens", "ids_crc32"])
                found["doc_id"] = found["doc_id"].astype("Int64")
                found.insert(1, "start", start + found["n_tokens"].cumsum() - found["n_tokens"])
                yield found

    tasks = files.select("path", before.alias("start")).repartition(max(1, files.count()), "path")
    return tasks.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` as token files and report what they hold; end id 2, tokenizer from TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, tokenizer, end_id=2, word_wise=True))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    return encode_documents(spark, table(spark, folder, "documents"), folder)
