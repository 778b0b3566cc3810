"""Find credentials in text: fixed patterns, and random-looking strings by two character Markov models.

One model learns how characters follow each other in random strings: made-up ones
over the alphabets that keys are written in, and the values that the patterns found
in the corpus. The other learns it from the ordinary words of all documents. A long run of identifier characters is
reported when the first explains it better than the second by a clear margin.
Ordinary words are those too short to be reported, each counted once, so that
unknown keys don't pass for ordinary however many there are.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]+")
MIN_RUN = 20
RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_RUN},}}")
MIN_VALUE, MIN_ACCESS = 6, 20
KINDS = ("assign", "access", "hex", "random")
#: Natural-log odds per character from which a run counts as random.
MARGIN = 1.0
#: Runs of fewer different characters are drawn lines or fillers, not keys.
MIN_CHARACTERS = 6
MASK = "[SECRET]"
#: Alphabets of random keys, and how many made-up strings of each the random model learns from.
ALPHABETS = [
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
]
SAMPLES, SAMPLE_LENGTH = 5000, 40

Span = tuple[int, int, int]  # start, index in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, without overlaps within a kind, sorted."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    for run in RUN.finditer(text):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, run.start(), run.end())]
    return sorted(spans)


def pair_counts(texts: list[str]) -> np.ndarray:
    """How often each of the 128 x 128 ASCII character pairs occurs inside words."""
    counts = np.zeros(1 << 14, np.int64)
    for text in texts:
        b = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        inside = (b > 32) & (b < 127)
        pairs = b[:-1].astype(np.uint16) << 7 | b[1:]
        counts += np.bincount(pairs[inside[:-1] & inside[1:]], minlength=1 << 14)
    return counts


def random_strings(seed: int = 7) -> list[str]:
    """Labelled samples of random keys, the same in every run."""
    rng = np.random.default_rng(seed)
    drawn = [np.array(list(letters))[rng.integers(len(letters), size=(SAMPLES, SAMPLE_LENGTH))] for letters in ALPHABETS]
    return ["".join(key) for keys in drawn for key in keys]


@dataclass(frozen=True)
class Scanner:
    """Log-odds of every character pair: random string against ordinary word."""

    odds: np.ndarray

    @staticmethod
    def of(random: np.ndarray, ordinary: np.ndarray) -> Scanner:
        """From pair counts; unseen pairs count a little, so without samples nothing is reported."""

        def log_transitions(counts: np.ndarray) -> np.ndarray:
            table = counts.reshape(128, 128) + 0.5
            return np.log(table / table.sum(axis=1, keepdims=True))

        return Scanner((log_transitions(random) - log_transitions(ordinary)).ravel())

    def score(self, run: str) -> float:
        """Mean log-odds per character pair that an ASCII string is random."""
        b = np.frombuffer(run.encode("ascii"), np.uint8)
        return float(self.odds[b[:-1].astype(np.uint16) << 7 | b[1:]].mean())

    def spans(self, text: str) -> list[Span]:
        """All pattern spans, and random runs that overlap none of them."""
        known = pattern_spans(text)
        more = [
            (m.start(), 3, m.end())
            for m in RUN.finditer(text)
            if all(m.end() <= start or end <= m.start() for start, _, end in known)
            and len(set(m[0])) >= MIN_CHARACTERS
            and self.score(m[0]) >= MARGIN
        ]
        return sorted(known + more)

    def masked(self, text: str) -> str:
        """The text with every span, overlapping ones together, replaced by MASK."""
        out, at = [], 0
        for start, _, end in self.spans(text):
            if start >= at:
                out += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*out, text[at:]])


def train(docs: DataFrame) -> Scanner:
    """Fit both models: made-up keys and pattern matches are labelled random, the short words of all documents ordinary.

    Every distinct string counts once. Every task adds up its pair counts, so
    at most 2 x 128 x 128 sums per task are merged and 128 x 128 reach the driver.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordinary, random = set(), set()
            for text in batch["text"]:
                text = text.as_py() or ""
                ordinary.update(word for word in WORD.findall(text) if len(word) < MIN_RUN)
                random.update(text[a:b] for a, kind, b in pattern_spans(text) if kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*ordinary, *random], pa.string()), pa.array([False] * len(ordinary) + [True] * len(random), pa.bool_())],
                names=["string", "random"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: np.zeros(1 << 14, np.int64), False: np.zeros(1 << 14, np.int64)}
        for batch in batches:
            for random in counts:
                counts[random] += pair_counts([" ".join(batch["string"].filter(pc.equal(batch["random"], random)).to_pylist())])
        seen = np.flatnonzero(counts[True] + counts[False])
        columns = [pa.array(x) for x in (seen, counts[True][seen], counts[False][seen])]
        yield pa.RecordBatch.from_arrays(columns, names=["pair", "random", "ordinary"])

    sums = (
        docs.select("text")
        .mapInArrow(examples, "string string, random boolean")
        .distinct()
        .mapInArrow(count, "pair long, random long, ordinary long")
        .groupBy("pair")
        .agg(F.sum("random").alias("random"), F.sum("ordinary").alias("ordinary"))
        .toArrow()
    )
    random, ordinary = pair_counts([" ".join(random_strings())]), np.zeros(1 << 14)
    random[sums["pair"].to_numpy()] += sums["random"].to_numpy()
    ordinary[sums["pair"].to_numpy()] = sums["ordinary"].to_numpy()
    return Scanner.of(random, ordinary)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Every document, with the secrets in ``text`` masked and ``n_chars``, if present, counted anew."""
    scanner = train(docs)

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(scanner.masked, na_action="ignore")

    clean = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, the number of matches per pattern, a digest of them, and all spans as text.

    Spans are ``kind:start:end`` in code points with exclusive ends, sorted by
    start and kind, joined by commas. A null text counts as empty.
    """
    scanner = train(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scanner.spans(text.as_py() or "") for text in batch["text"]]
            written = [[f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans] for spans in rows]
            fixed = [",".join(w for w, s in zip(ws, spans, strict=True) if s[1] < 3) for ws, spans in zip(written, rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    *[pa.array([sum(s[1] == kind for s in spans) for spans in rows], pa.int64()) for kind in range(3)],
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in fixed], pa.string()),
                    pa.array([",".join(x) for x in written], pa.string()),
                ],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
