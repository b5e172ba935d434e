"""Secret scanning with inferred grammars.

Known patterns (assignments to a password-like name, access keys, long hex
strings) give the first spans. Their values are labelled credentials: from a
bounded sample a probabilistic automaton is inferred by building the prefix tree of
their character classes and merging states whose next-symbol
frequencies are statistically compatible. Every other token long enough to
be a credential is then scored by how much likelier its format is under
that automaton than under the classes of ordinary tokens, so keys without a
telling name are found too.

A NULL text holds nothing. Spans count code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.inputs import read_corpus_table, small_batches

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")

#: Credentials taken for learning, and as many ordinary tokens.
SAMPLE = 400
#: How much likelier, in bits per character, a secret's format must be.
MARGIN = 0.5

_CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                          **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
                          **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"),
                          **dict.fromkeys("+/_.=-", "-")})
_CLASS_SIZE = {"0": 10, "a": 6, "g": 20, "A": 26, "-": 6}
_END = ""


@dataclass(eq=False)
class State:
    """One automaton state: how often each symbol (or the end) came next, and where it leads."""

    seen: Counter = field(default_factory=Counter)
    to: dict[str, State] = field(default_factory=dict)


def _differ(a: State, b: State, strictness: float) -> bool:
    """Hoeffding's bound: do the states' next-symbol frequencies differ?"""
    n, m = a.seen.total(), b.seen.total()
    bound = strictness * (1 / math.sqrt(n) + 1 / math.sqrt(m))
    return any(abs(a.seen[s] / n - b.seen[s] / m) > bound for s in a.seen.keys() | b.seen.keys())


def _compatible(a: State, b: State, strictness: float) -> bool:
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if _differ(a, b, strictness):
            return False
        todo += [(a.to[s], b.to[s]) for s in b.to.keys() & a.to.keys()]
    return True


def _fold(kept: State, tree: State) -> None:
    """Add a subtree's counts to the automaton from ``kept`` on."""
    todo = [(kept, tree)]
    while todo:
        kept, tree = todo.pop()
        kept.seen += tree.seen
        for s, child in tree.to.items():
            if s in kept.to:
                todo.append((kept.to[s], child))
            else:
                kept.to[s] = child


def infer_automaton(samples: Iterable[str], confidence: float = 0.05) -> State:
    """Merge compatible states of the samples' prefix tree, nearest to the root first."""
    root = State()
    for sample in samples:
        state = root
        for s in sample.translate(_CLASSES):
            state.seen[s] += 1
            state = state.to.setdefault(s, State())
        state.seen[_END] += 1
    strictness = math.sqrt(0.5 * math.log(2 / confidence))
    kept, front = [root], [(root, s) for s in sorted(root.to)]
    while front:
        parent, s = front.pop(0)
        state = parent.to[s]
        if any(state is k for k in kept):
            continue
        match = next((k for k in kept if _compatible(k, state, strictness)), None)
        if match is None:
            kept.append(state)
            front += [(state, x) for x in sorted(state.to)]
        else:
            parent.to[s] = match
            _fold(match, state)
            front += [(k, x) for k in kept for x in sorted(k.to)
                      if not any(k.to[x] is y for y in kept) and (k, x) not in front]
    return root


@dataclass
class SecretFormats:
    """The inferred automaton and the class frequencies of ordinary tokens."""

    automaton: State
    ordinary: Counter

    def evidence(self, token: str) -> float:
        """Bits per character by which the token looks more like a credential."""
        state, bits = self.automaton, 0.0
        total, kinds = self.ordinary.total() + len(_CLASS_SIZE), len(_CLASS_SIZE) + 1
        for s in token.translate(_CLASSES):
            n = state.seen.total() if state else 0
            here = ((state.seen[s] if state else 0) + 0.01) / (n + 0.01 * kinds)
            bits += math.log2(here) - math.log2((self.ordinary[s] + 1) / total)
            state = state.to.get(s) if state else None
        return bits / len(token)


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of the known patterns as (start, kind, end, credential), in order."""
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    for token in _TOKEN.finditer(text):
        spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text, *token.span())]
    return sorted(spans)


def other_tokens(text: str, spans: list[tuple]) -> list[tuple[int, int, str]]:
    """Tokens as long as credentials that no known span touches."""
    return [(m.start(), m.end(), m[0]) for m in _TOKEN.finditer(text)
            if not any(a < m.end() and m.start() < b for a, _, b, *_ in spans)]


def find_secrets(text: str, formats: SecretFormats | None) -> list[tuple[int, int, int, str]]:
    """All spans of a text: those of the known patterns and those the grammar adds."""
    spans = known_spans(text)
    if formats:
        spans += [(a, 3, b, token) for a, b, token in other_tokens(text, spans)
                  if formats.evidence(token) > MARGIN]
    return sorted(spans)


def learn_formats(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> SecretFormats | None:
    """Infer the credential grammar from all texts' labelled tokens.

    Of the distinct credentials, and of the distinct ordinary tokens, the
    ``sample`` lowest by hash are used: the same ones in any partitioning. Without at least 20 of
    each there is nothing to learn from and the known patterns stand alone.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            found = set()
            for t in part.column(0).to_pylist():
                spans = known_spans(t or "")
                found.update((v[:200], True) for *_, v in spans)
                found.update((v[:200], False) for *_, v in other_tokens(t or "", spans))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.bool_())], ["value", "secret"])

    tokens = docs.select(docs[text]).mapInArrow(labelled, "value string, secret boolean")
    pick = F.min_by("value", F.xxhash64("value"))
    # One value per hash bucket: a bounded, repeatable sample in one aggregation.
    picked = (tokens.groupBy("secret", F.pmod(F.xxhash64("value", F.lit(1)), F.lit(sample)).alias("b"))
              .agg(pick.alias("value")).collect())
    secrets = sorted(r["value"] for r in picked if r["secret"])
    others = sorted(r["value"] for r in picked if not r["secret"])
    if min(len(secrets), len(others)) < 20:
        return None
    return SecretFormats(infer_automaton(secrets), Counter("".join(others).translate(_CLASSES)))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every credential replaced by ``mark``; names before it stay readable."""
    formats = learn_formats(docs, text)
    at = docs.columns.index(text)

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        out, done = [], 0
        for _, _, end, secret in sorted(find_secrets(value, formats), key=lambda s: s[2]):
            start = max(done, end - len(secret))
            if end > start:
                out += [value[done:start], mark]
                done = end
        return "".join([*out, value[done:]]) if out else value

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            texts = pa.array([clean(t) for t in part.column(at).to_pylist()], pa.string())
            yield part.set_column(at, part.schema.names[at], texts)

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    formats = learn_formats(docs)

    def listed(spans: list[tuple]) -> str:
        return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b, _ in spans)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            found = [find_secrets(t or "", formats) for t in part.column(1).to_pylist()]
            base = [[s for s in spans if s[1] < 3] for spans in found]
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64())
                      for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *counts,
                 pa.array([hashlib.sha256(listed(s).encode()).hexdigest() for s in base], pa.string()),
                 pa.array(list(map(listed, found)), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.mapInArrow(report, "doc_id long, n_assign long, n_access long, n_hex long, "
                                   "base_sha256 string, spans string")
