"""Byte-level BPE encoding and decoding through a sentencepiece model.

A vocabulary of ranked byte sequences is serialised as a sentencepiece BPE model: every byte
becomes one character, and every piece scores minus its rank, so sentencepiece merges in
rank order. The normaliser changes nothing. Texts are split by a pattern, each match is
encoded on its own, and ids are decoded by mapping the pieces' characters back to bytes.

Defined results: a null text counts as empty and has no ids. Texts of any length are worked
through in blocks. Repeated rows each get a row.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from millwright.sources.tables import read_raw

# Splits a text before encoding: contractions, words, numbers, other signs, white space.
# L, N and S stand for the letters, the number characters and white space.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
BLOCK = 1 << 18  # characters that are encoded at a time
CACHED_MATCHES = 400_000
FIRST_CHARACTER = 0x100  # byte b is written as the character 0x100 + b
NO_BYTE = b"\xff"  # never part of UTF-8
BLOCK_END = regex.compile(r"\S(?=\s)")


def _to_characters(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8).astype("<u2") + FIRST_CHARACTER).tobytes().decode("utf-16-le")


def _to_bytes(characters: str) -> bytes:
    return bytes([ord(c) - FIRST_CHARACTER for c in characters])


def _fast_split() -> re.Pattern:
    """The split pattern for characters below 0x10000.

    Python's own pattern engine is much faster, but needs the classes written as ranges.
    """
    low = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    ranges = {}
    for name, members in CLASSES.items():
        runs = (m.span() for m in regex.finditer(f"{members}+", low))
        ranges[name] = "".join([f"{re.escape(low[a])}-{re.escape(low[b - 1])}" for a, b in runs])
    return re.compile(SPLIT.format(**ranges))


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary file with a base64 byte sequence and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def serialise(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a sentencepiece model whose ids are the ranks.

    Ranks must run from 0 without gaps. One more id is added for unknown characters, which
    never occur, since all 256 bytes must be in the vocabulary.
    """
    ordered = sorted(ranks, key=ranks.get)
    if [ranks[p] for p in ordered] != list(range(len(ordered))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("the vocabulary needs all single bytes and ranks from 0 without gaps")
    model = proto.ModelProto()
    for rank, piece in enumerate(ordered):
        model.pieces.add(piece=_to_characters(piece), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size, spec.unk_id = proto.TrainerSpec.BPE, len(model.pieces), len(ordered)
    spec.bos_id = spec.eos_id = spec.pad_id = -1
    norm = model.normalizer_spec
    norm.name, norm.precompiled_charsmap = "identity", b""
    norm.add_dummy_prefix = norm.remove_extra_whitespaces = norm.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes and decodes with a serialised model.

    Ids are kept as little-endian unsigned 32-bit integers. Matches that are a piece
    themselves are always that piece.
    """

    def __init__(self, model: bytes):
        self.processor = spm.SentencePieceProcessor(model_proto=model)
        count = self.processor.get_piece_size() - 1
        self.pieces = [_to_bytes(self.processor.id_to_piece(i)) for i in range(count)]
        self.whole = {p: i for i, p in enumerate(self.pieces)}
        self.split, self.fast_split = regex.compile(SPLIT.format(**CLASSES)), _fast_split()
        self.known: dict[str, bytes] = {}

    def _learn(self, matches: set[str]) -> None:
        """Encode new matches together and remember their ids."""
        if len(self.known) + len(matches) > CACHED_MATCHES:
            self.known.clear()
        new = [m for m in matches if m not in self.known]
        data = [m.encode("utf-8") for m in new]
        characters = _to_characters(NO_BYTE.join(data)).split(_to_characters(NO_BYTE)) if new else []
        for match, own, ids in zip(new, data, self.processor.encode(characters, out_type=int, num_threads=1)):
            whole = self.whole.get(own)
            self.known[match] = np.array(ids if whole is None else [whole], "<u4").tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's ids, in blocks.

        Blocks end where white space follows another character; no match crosses such a place.
        """
        at = 0
        while at < len(text):
            end = BLOCK_END.search(text, at + BLOCK)
            part = text[at : end.start() + 1 if end else len(text)]
            at += len(part)
            narrow = len(part.encode("utf-16-le")) == 2 * len(part)
            split = self.fast_split if narrow else self.split
            matches = split.findall(part)
            self._learn(set(matches))
            yield b"".join(map(self.known.__getitem__, matches))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], keys: list[str], ids: bool = True) -> DataFrame:
    """Columns `keys` of `docs` plus the encoding of each whole `text`.

    Adds n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers),
    decoded_sha256 (of the bytes that the ids decode to) and, if `ids` is set, the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(serialise(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            counts, encoded, decoded, parts = [], [], [], []
            for text in batch.column(len(keys)):
                of_ids, of_bytes, size = hashlib.sha256(), hashlib.sha256(), 0
                for part in codec.encode(text.as_py() or ""):
                    of_ids.update(part)
                    of_bytes.update(codec.decode(part))
                    size += len(part) // 4
                    if ids:
                        parts.append(part)
                counts.append(size)
                encoded.append(of_ids.hexdigest())
                decoded.append(of_bytes.hexdigest())
            cols = [batch.column(i) for i in range(len(keys))]
            cols += [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]
            if ids:
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                cols.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), "<i4")))
            yield pa.RecordBatch.from_arrays(cols, names)

    rows = docs.select(*keys, F.col("text").alias("_text"))
    new = {"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit("")}
    if ids:
        new["ids"] = F.array(F.lit(0))
    schema = rows.drop("_text").withColumns(new).schema
    names = schema.names
    return rows.mapInArrow(run, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual byte vocabulary in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def run_byte_bpe(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the documents under `root`."""
    ranks = read_ranks(vocabulary_path(tokenizer_dir))
    return encode_documents(read_raw(spark, root, "documents"), ranks, ["doc_id"], ids=False)
