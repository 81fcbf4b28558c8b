"""Secrets in texts: fixed patterns, and a character network that judges what the patterns miss.

The patterns find assignments of passwords and keys, access keys and long hex
strings. Other long strings with digits are candidates. A small convolutional
network in numpy reads every whole candidate with the characters around it.

It learns from the patterns' findings, with the keyword or prefix that gave
them away left out, and from ordinary long strings: numbers and joined words
of the same texts. Each finding also appears with its characters dealt anew
from other alphabets, so that it is the disorder that counts. Access keys, and
findings dealt anew in their alphabet, take no part in the fitting. They stand
for kinds that nobody has labelled: the threshold still finds a given
share of them.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.common import free_name, table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "candidate")
#: Characters shown before and after a candidate, and how many the network reads at once.
AROUND = 12
PIECE = 96
#: Most examples of each label that the network is fitted to.
FIT_FINDINGS = 6000
RECALL = 0.97
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = {
    "mixed": LOWER + UPPER + DIGITS, "base64": LOWER + UPPER + DIGITS + "+/", "lower": LOWER + DIGITS,
    "upper hex": "ABCDEF" + DIGITS, "access": UPPER + DIGITS,
}
#: What may stand between a secret and the words around it.
QUOTES = " \t\n\"'`.,;:=()[]{}<>"
SPANS = "array<struct<kind:string,start:long,end:long>>"
EXAMPLE = "kind string, around string, label int"
Span = tuple[str, int, int]


def find_spans(text: str | None) -> list[Span]:
    """Kind, start and end of every finding of the patterns and every candidate, by start and kind.

    Positions count code points. Candidates that overlap a finding are left
    out. A null text has none.
    """
    text = text or ""
    low = text.lower()
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        if re.search(r"\d", m[0]) and not any(s < m.end() and m.start() < e for s, _, e in known):
            found.append((m.start(), 3, m.end()))
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


def shown(text: str, start: int, end: int) -> str:
    """A whole candidate with the characters around it."""
    return text[max(0, start - AROUND) : start].rjust(AROUND, "\0") + text[start : end + AROUND]


def examples(text: str | None) -> Iterator[tuple[str, str, int]]:
    """Kind, characters and label (1 for secrets) of what a text can teach the network.

    Secrets are the values that the patterns find, without the keyword or
    prefix, and others of other alphabets in their place. Ordinary strings are
    candidates without a letter, made-up numbers, and neighbouring words and
    numbers joined into one. All stand between neighbouring words of the text,
    so that only the strings themselves differ. What is drawn depends on the text alone.
    """
    text = text or ""
    draw = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    words = ["", *text.split(maxsplit=400)[:400], "", ""]

    def placed(value: str) -> str:
        at = draw.randrange(len(words) - 2)
        before, after = words[at].strip(QUOTES), words[at + 1].strip(QUOTES)
        return f"{before} "[-AROUND:].rjust(AROUND, "\0") + value + f" {after}"[:AROUND]

    for kind, start, end in find_spans(text):
        if kind == "candidate":
            if not re.search("[A-Za-z]", text[start:end]):
                yield "number", placed(text[start:end]), 0
            continue
        yield kind, placed(ASSIGN.match(text, start)[2] if kind == "assign" else text[start + 4 * (kind == "access") : end]), 1
        for other, alphabet in ALPHABETS.items():
            for most in (0, 0, 5, 5):
                prefix = "".join(draw.choices(LOWER, k=draw.randint(0, most))) + draw.choice("_-") * (most > 0)
                yield other, placed(prefix + "".join(draw.choices(alphabet, k=draw.randint(16, 64)))), 1
    for sign in "-_/" if len(words) > 8 else "":
        at, n = draw.randrange(1, len(words) - 7), draw.randint(0, 6)
        numbers = [str(draw.randrange(10 ** draw.randint(1, 8))) for _ in range(1 if n else 3)]
        names = {"name": sign.join([*words[at : at + n], *numbers]), "number": str(draw.randrange(10**15, 10**19))}
        for kind, name in names.items():
            name = re.sub(r"[^A-Za-z0-9+/_=-]", "", name)
            if len(name) >= 16:
                yield kind, placed(name), 0


def labelled_examples(docs: DataFrame) -> DataFrame:
    """``examples`` of the ``text`` of every row of ``docs``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [example for text in batch["text"] for example in examples(text.as_py())]
            columns = zip(*found, strict=True) if found else ((), (), ())
            kinds = (pa.string(), pa.string(), pa.int32())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["kind", "around", "label"])

    return docs.select("text").mapInArrow(find, EXAMPLE)


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, the maximum over positions and a linear layer, then Platt scaling."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0
    WIDTH = 5

    @classmethod
    def new(cls, seed: int = 11, size: int = 8, filters: int = 24) -> CharacterNetwork:
        make = np.random.default_rng(seed).normal
        return cls(
            make(0, 0.5, (128, size)),
            make(0, (cls.WIDTH * size) ** -0.5, (cls.WIDTH * size, filters)),
            np.zeros(filters),
            np.append(make(0, filters**-0.5, filters), 0.0),
        )

    @classmethod
    def pieces(cls, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """ASCII codes of each text in overlapping pieces of fixed length, and each text's first piece.

        No position of the filters falls between two pieces. Other characters are question marks, and zeros follow
        every text.
        """
        step, texts = PIECE - cls.WIDTH + 1, [t + "\0" * 2 * cls.WIDTH for t in texts]
        parts = [[t[i : i + PIECE] for i in range(0, max(1, len(t) - cls.WIDTH + 1), step)] for t in texts]
        data = b"".join(p.encode("ascii", "replace").ljust(PIECE, b"\0") for own in parts for p in own)
        return np.frombuffer(data, np.uint8).reshape(-1, PIECE).astype(np.int64), np.cumsum([0, *map(len, parts)])[:-1]

    def forward(self, codes: np.ndarray) -> tuple:
        letters = self.embedding[codes]
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.WIDTH, axis=1).swapaxes(2, 3)
        windows = windows.reshape(*windows.shape[:2], -1)
        signal = windows @ self.filters + self.bias
        where = signal.argmax(axis=1)
        top = np.maximum(np.take_along_axis(signal, where[:, None], 1)[:, 0], 0)
        return top @ self.output[:-1] + self.output[-1], top, where, windows

    def logits(self, texts: list[str]) -> np.ndarray:
        """The network's answer for each whole text: the maximum is taken over all its pieces."""
        found = [np.empty(0)]
        for at in range(0, len(texts), 256):
            codes, first = self.pieces(texts[at : at + 256])
            tops = np.concatenate([self.forward(codes[i : i + 256])[1] for i in range(0, len(codes), 256)])
            found.append(np.maximum.reduceat(tops, first, axis=0) @ self.output[:-1] + self.output[-1])
        return np.concatenate(found)

    def score(self, texts: list[str]) -> np.ndarray:
        """The calibrated chance that each text shows a secret."""
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.logits(texts) + b, -50, 50)))

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5) -> None:
        """Adam over mini-batches, with both labels weighted alike."""
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        values = [self.embedding, self.filters, self.bias, self.output]
        means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
        draw, step = np.random.default_rng(seed), 0
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(codes)), max(1, len(codes) // 64)):
                logit, top, where, windows = self.forward(codes[rows])
                wrong = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels[rows]) * weight[rows] / len(rows)
                back = wrong[:, None] * self.output[:-1] * (top > 0)
                chosen = np.take_along_axis(windows, where[:, :, None], 1)
                letters = np.zeros_like(self.embedding)
                at = codes[rows][np.arange(len(rows))[:, None, None], where[:, :, None] + np.arange(self.WIDTH)]
                part = (back[:, :, None] * self.filters.T).reshape(*at.shape, -1)
                np.add.at(letters, at, part)
                slopes = [
                    letters,
                    np.einsum("nf,nfd->df", back, chosen),
                    back.sum(axis=0),
                    np.append(wrong @ top, wrong.sum()),
                ]
                step += 1
                for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, texts: list[str], labels: np.ndarray, recall: float) -> None:
        """Platt scaling, then a threshold that keeps ``recall`` of the secrets.

        It lies halfway between the highest such threshold and the next ordinary string below it, which leaves room
        for kinds of secrets that look less like one, at no more false alarms here.
        """
        logits = self.logits(texts)
        a, b = 1.0, 0.0
        target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
        for _ in range(500):
            wrong = 1 / (1 + np.exp(-np.clip(a * logits + b, -50, 50))) - target
            a, b = a - 0.05 * float((wrong * logits).mean()), b - 0.05 * float(wrong.mean())
        self.scale = a, b
        secret = np.sort(logits[labels == 1])
        highest = secret[int((1 - recall) * len(secret))]
        below = logits[(labels == 0) & (logits < highest)]
        middle = (highest + below.max()) / 2 if len(below) else highest
        self.threshold = float(1 / (1 + np.exp(-np.clip(a * middle + b, -50, 50))))


def learn(findings: DataFrame, most: int = FIT_FINDINGS, recall: float = RECALL) -> CharacterNetwork | None:
    """A network fitted to ``findings``, which have ``kind``, ``around`` and ``label``.

    At most ``most`` of each label are used, those with the smallest hashes.
    Access keys and a third of the ordinary strings calibrate, or a third of
    everything where there are too few access keys. Without both labels in
    both parts there is nothing to learn, and the result is None.
    """
    hashed = F.xxhash64("around")
    rows = [
        row
        for label in (0, 1)
        for row in findings.where(F.col("label") == label)
        .select("kind", "around", "label", hashed.alias("hash"))
        .distinct()
        .orderBy("hash", "around", "kind")
        .limit(most)
        .collect()
    ]
    labels = np.array([row["label"] for row in rows], float)
    third = np.array([row["hash"] % 3 == 0 for row in rows], bool)
    unseen = np.array([row["kind"] == "access" for row in rows], bool)
    aside = np.where(labels == 1, unseen, third) if 20 <= unseen.sum() < labels.sum() / 2 else third
    if any(not 0 < labels[part].sum() < part.sum() for part in (aside, ~aside)):
        return None
    codes, first = CharacterNetwork.pieces([row["around"] for row, out in zip(rows, aside, strict=True) if not out])
    sizes = np.diff(first, append=len(codes))
    network = CharacterNetwork.new()
    network.fit(codes, np.repeat(labels[~aside], sizes))
    network.calibrate([row["around"] for row, out in zip(rows, aside, strict=True) if out], labels[aside], recall)
    return network


def secrets_in(text: str | None, network: CharacterNetwork | None) -> list[Span]:
    """The spans of the patterns, and the candidates that ``network`` takes for secrets."""
    found = find_spans(text)
    judged = [(start, end) for kind, start, end in found if kind == "candidate"]
    if not judged:
        return found
    good = network.score([shown(text, *span) for span in judged]) >= network.threshold if network else [False] * len(judged)
    kept = {span for span, secret in zip(judged, good, strict=True) if secret}
    return [span for span in found if span[0] != "candidate" or span[1:] in kept]


def secret_spans(text: Column, network: CharacterNetwork | None) -> Column:
    """``secrets_in`` each text, as structs of ``kind``, ``start`` and ``end``."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        names = [f.name for f in kind]
        found = (secrets_in(t.as_py(), network) for t in texts)
        return pa.array([[dict(zip(names, span, strict=True)) for span in spans] for spans in found], pa.list_(kind))

    return find(text)


def as_text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the patterns' findings, and all spans.

    A null text has none. Repeated rows give repeated results; an empty table
    gives none. The network learns from the same documents.
    """
    docs = table(spark, root, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), learn(labelled_examples(docs))).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "candidate")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans")
    )


def mask(text: str, found: list[Span], sign: str = "[secret]") -> str:
    """``text`` with ``sign`` in place of every span; overlapping spans are one."""
    out, at = [], 0
    for start, end in sorted(span[1:] for span in found):
        if start >= at:
            out += [text[at:start], sign]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` set to the new length; others stay as they are."""
    network = learn(labelled_examples(docs))

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        found = ((text, secrets_in(text, network)) for text in (t.as_py() for t in texts))
        return pa.array([mask(text, spans) if spans else None for text, spans in found], pa.string())

    own = free_name(docs, "masked")
    clean = docs.withColumn(own, masked(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length(own).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.col(own).isNotNull(), length).otherwise(F.col("n_chars")))
    return clean.withColumn("text", F.coalesce(own, "text")).select(*docs.columns)
