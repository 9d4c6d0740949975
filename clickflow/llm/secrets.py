"""Credentials in texts: fixed patterns, and strings that compression finds new where a secret is expected.

A candidate is a long run of key characters shortly after a word such as ``key`` or
``credentials``. Zstandard is primed with common identifiers and the surrounding text; the
bytes that the candidate then adds tell how much of it is neither code nor a repetition.
Random keys add nearly their own length, names and paths much less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.blocks import text_blocks, texts_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = re.compile(r"(?:key|secret|token|passw|credential|bearer|auth|private|signature)[a-z_]{0,12}[\"'`]?[\s:=>(,]{1,4}", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Words of which names in code are made.
IDENTIFIERS = (
    "access account address application argument array authentication authorization base buffer cache callback certificate client "
    "cluster column command common component config configuration connection constant container content context controller count "
    "create credentials current data database default delete description directory document driver element encoding endpoint "
    "environment error event example exception execute expression factory field file filter format function group handler header "
    "identifier implementation index information input instance interface internal item iterator length library list listener load "
    "local location manager message metadata method model module name network node number object operation option output package "
    "parameter parser password path pattern permission pipeline policy position prefix private process processor product production "
    "project property protocol provider public query queue reader record reference region register remote repository request resource "
    "response result return role root schema secret security select server service session setting signature source staging state "
    "static status storage stream string structure system table target template test text thread time timestamp token transaction "
    "transform type update upload user utility validation value variable vector version window worker writer"
)


def novelty(candidate: str, around: str) -> float:
    """Bytes that ``candidate`` adds to its surroundings when compressed, as a share of its length."""
    known = zstandard.ZstdCompressionDict((IDENTIFIERS + " " + around).encode("utf-8", "surrogatepass"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    raw = candidate.encode()
    return (len(packer.compress(raw)) - len(packer.compress(b""))) / len(raw)


def find_secrets(text: str, threshold: float = 0.8, window: int = 400) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    measured, secret = set(), set()
    for context in SENSITIVE.finditer(text):
        for m in CANDIDATE.finditer(text, context.end(), context.end() + 200):
            if m.start() in measured:
                continue
            measured.add(m.start())
            # The search range may have cut a long run.
            end = CANDIDATE.match(text, m.start()).end()
            word = text[m.start() : end]
            if word in secret or not re.search("[0-9]", word) or not re.search("[A-Za-z]", word) or any(a < end and m.start() < b for a, b, _ in spans):
                continue
            if novelty(word, _around(text, m.start(), end, window)) >= threshold:
                secret.add(word)
    return sorted(spans + _everywhere(text, secret, spans), key=lambda s: (s[0], KINDS.index(s[2])))


def _around(text: str, start: int, end: int, window: int) -> str:
    """The surroundings of a candidate, with spaces where it stands again: a repeated key is no less secret."""
    word, reach = text[start:end], window + end - start
    before, after = (part.replace(word, " " * len(word)) for part in (text[max(0, start - reach) : start], text[end : end + reach]))
    return before[-window:] + " " + after[:window]


def _everywhere(text: str, secret: set[str], spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """All places of the secret strings that other spans don't cover."""
    if not secret:
        return []
    open_, found = bytearray(b"1") * len(text), []
    for start, end, _ in spans:
        open_[start:end] = bytes(end - start)
    for word in sorted(secret, key=lambda w: (-len(w), w)):
        start = text.find(word)
        while start >= 0:
            end = start + len(word)
            if any(open_[start:end]):
                found.append((start, end, "novel"))
                open_[start:end] = bytes(len(word))
            start = text.find(word, end)
    return found


SPANS = "array<struct<start: int, end: int, kind: string>>"


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, secrets) of whole texts: an array of spans, empty where nothing is found.

    Null texts count as empty. Repeated rows and null ids are returned as they come; an empty table gives none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for block in text_blocks(batches, "text"):
            found = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t)] for t in texts_of(block, "text")]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id long, secrets {SPANS}"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text_col`` replaced by ``mark``; null texts stay null."""
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: t if t is None else _without(t, mark))

    return docs.withColumn(text_col, clean(F.col(text_col)))


def _without(text: str, mark: str) -> str:
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if end > at:
            out += [text[at:start], mark] if start >= at else []
            at = end
    return "".join(out) + text[at:] if at else text
