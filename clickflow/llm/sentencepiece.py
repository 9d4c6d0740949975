"""SentencePiece models run by the tokenizers library.

The model file is a protobuf. Its normaliser settings, pieces and scores are rebuilt as a
tokenizers pipeline: precompiled character map, white-space rules, the metaspace marker,
byte-pair merges or unigram scores, and byte fallback. Every distinct chunk that a worker
encodes is held against the sentencepiece library itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from clickflow.llm.blocks import text_blocks, texts_of
from clickflow.llm.chunks import ChunkEncoder

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.trainer_spec.model_type not in (UNIGRAM, BPE) or any(p.type == USER_DEFINED for p in model.pieces):
        raise ValueError("only unigram and BPE models without user-defined pieces can be rebuilt")
    return model


def _merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that form another piece, best score first."""
    found = [(-score, len(piece[:i]), piece[:i], piece[i:]) for piece, score in pieces.items() for i in range(1, len(piece))
             if piece[:i] in pieces and piece[i:] in pieces]
    return [(a, b) for _, _, a, b in sorted(found)]


def build_tokenizer(path: str) -> Tokenizer:
    """A tokenizer that gives the ids of the SentencePiece model at ``path`` and decodes them."""
    model = read_model(path)
    unk = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
    fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == BPE:
        core = models.BPE({p.piece: i for i, p in enumerate(model.pieces)},
                          _merges({p.piece: p.score for p in model.pieces if p.type == NORMAL}),
                          unk_token=model.pieces[unk].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], unk_id=unk, byte_fallback=fallback)
    tokenizer, spec = Tokenizer(core), model.normalizer_spec
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    strip = [decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


def chunker(path: str) -> Callable[[str], list[str]]:
    """How texts may be cut so that the ids of the chunks, in a row, are those of the text.

    Before spaces and line breaks, if the model has no piece that reaches across, spells out
    unknown characters and leaves white space as it is; otherwise the text stays whole. Where
    the model puts a space before each text, the first chunk has it already.
    """
    model = read_model(path)
    spec, pieces = model.normalizer_spec, [p.piece for p in model.pieces]
    prefix = " " if spec.add_dummy_prefix else ""
    if (spec.remove_extra_whitespaces or spec.precompiled_charsmap or not model.trainer_spec.byte_fallback
            or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)):
        return lambda text: [prefix + text] if text else []
    runs = re.compile(r"\n[^ \n]*| *[^ \n]+| +")

    def cut(text: str) -> list[str]:
        if not text or SPACE in text:
            return [prefix + text] if text else []
        text = prefix + text
        if "  " in text or " \n" in text or "\0" in text or text[-1] == " ":
            return runs.findall(text)
        return text.replace("\n", "\0\n").replace(" ", "\0 ").removeprefix("\0").split("\0")

    return cut


class TextEncoder:
    """Piece ids of whole texts by the rebuilt tokenizer, each new chunk held against the model."""

    def __init__(self, path: str, threads: int) -> None:
        os.environ["RAYON_NUM_THREADS"], os.environ["TOKENIZERS_PARALLELISM"] = str(threads), "true"
        self.tokenizer, self.reference, self.threads = build_tokenizer(path), SentencePieceProcessor(model_file=path), threads
        self.prefixed = read_model(path).normalizer_spec.add_dummy_prefix
        self.cut, self.chunks = chunker(path), ChunkEncoder(self._new_chunks, limit=250_000)

    def _new_chunks(self, chunks: list[str]) -> list[list[int]]:
        if not self.prefixed:
            return self._checked(chunks)
        # The model adds the first space itself. It would add one before a line break too, whose piece is
        # dropped, and none to an empty text, so a chunk of spaces gets a line break for company.
        broken, blank = [c[0] == "\n" for c in chunks], [not c.strip(" ") for c in chunks]
        ids = self._checked([c if n else c[1:] + "\n" if b else c[1:] for c, n, b in zip(chunks, broken, blank)])
        return [i[1:] if n else i[:-1] if b else i for i, n, b in zip(ids, broken, blank)]

    def _checked(self, chunks: list[str]) -> list[list[int]]:
        """Ids of the chunks by the rebuilt tokenizer, the same as the model's."""
        out: list[list[int]] = []
        for at in range(0, len(chunks), 10_000):  # the library's results take far more room than the ids
            some = chunks[at : at + 10_000]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            for chunk, own, other in zip(some, ids, self.reference.encode(some, num_threads=self.threads)):
                if own != other:
                    raise ValueError(f"the rebuilt tokenizer and the model disagree on {chunk[:200]!r}")
            out += ids
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.chunks.encode([self.cut(t) for t in texts])


@cache
def text_encoder(path: str, threads: int) -> TextEncoder:
    """One encoder per worker process, so that tasks go on with the chunks of earlier ones."""
    return TextEncoder(path, threads)


@cache
def decoder(path: str) -> Decoder:
    return Decoder(path)


class Decoder:
    """Texts of piece ids. The bytes of most pieces are joined from a table; the tokenizers library decodes the rest."""

    def __init__(self, path: str) -> None:
        model = read_model(path)
        self.path, self.prefixed = path, model.normalizer_spec.add_dummy_prefix
        self.table = {i: bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode()
                      for i, p in enumerate(model.pieces) if p.type in (NORMAL, BYTE)}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return build_tokenizer(self.path)

    def text(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self.table.__getitem__, ids)).decode()
        except (KeyError, UnicodeDecodeError):  # control pieces, or bytes that are no text
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if self.prefixed and text[:1] == " " else text


def _encode(path: str, threads: int, decode_too: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path, threads)
        for block in text_blocks(batches, "text"):
            ids, counts = encoder.encode(texts_of(block, "text"))
            ends = np.concatenate([[0], np.cumsum(counts)])
            columns = {"doc_id": block.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))}
            if decode_too:
                text = decoder(path).text
                columns["text"] = pa.array([text(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def encode(docs: DataFrame, model_path: str, threads: int = 2, id_col: str = "doc_id", text_col: str = "text", decode_too: bool = False) -> DataFrame:
    """Rows (doc_id, ids) with the piece ids of whole texts, and with ``decode_too`` the ``text`` that they decode to.

    Null and empty texts have no ids. Repeated rows and null document ids are returned as they
    come; an empty table gives none. A chunk on which the rebuilt tokenizer and the model
    disagree ends the job with an error. The model file must be readable on every executor.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(model_path, threads, decode_too), "doc_id long, ids array<int>" + (", text string" if decode_too else "")))


def decode(tokens: DataFrame, model_path: str, ids_col: str = "ids", to: str = "text") -> DataFrame:
    """``tokens`` with the text of its ids as column ``to``; null ids give null.

    Ids that were encoded in the same job take a second Python process per core here; ``encode`` can decode them itself.
    """
    @F.pandas_udf("string")
    def texts(ids):
        text = decoder(model_path).text
        return ids.map(lambda i: None if i is None else text(i.tolist()))

    return tokens.withColumn(to, texts(F.col(ids_col)))
