"""Secrets in documents: candidate strings judged by a random forest.

Every run of 12 or more key-like characters with letters and digits is a
candidate, and so is every whole value after an assignment or a word such as
"password", whatever its signs and length.  The forest reads its length, the changes between kinds of
characters, how much of it is made of dictionary words, whether it is part of
a path, and the words next to it, and removes the false positives: digests,
identifiers, file names, placeholders.

Teams train it on their own triaged findings (``fit``).  ``starter_findings``
makes up a first labelled set by rule, in the published shapes of credentials
and of the strings that are most often mistaken for them.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import widened

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])[A-Za-z0-9+/_\-]{12,}={0,2}")
#: Where a value starts, and the value itself: in quotes, or up to white space or the next assignment.
GIVEN = re.compile(r"(?:[=:]+>?(?!//)|(?:passw(?:or)?d|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer)\w*[\"']?(?:\s+(?:is|was)\b)?)\s*", re.I)
QUOTED = re.compile(r"""\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'""")
BARE = re.compile(r"""[\"']?([^\s\"'=:])""")
#: Where a value without quotes ends.
STOP = re.compile(r"""(?=[\"']?[,;.]?(?:[\s\"]|$)|[&,;|][\w.-]+[=:])""")
BEFORE, AFTER = 48, 24
LIKELY = 0.5
FOUND = "array<struct<start:int,length:int,score:double>>"

#: Words that tend to stand next to secrets, next to digests and identifiers, and next to made-up values.
SECRET_WORDS = re.compile(r"passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth", re.I)
NAME_WORDS = re.compile(r"commit|sha-?\d|md5|digest|checksum|hash|etag|uuid|guid|revision|build|order|invoice|session.?id|version|file|image", re.I)
SAMPLE_WORDS = re.compile(r"example|sample|dummy|placeholder|your|changeme|fake|xxxx|1234567|abcdef", re.I)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
NAMED = re.compile(r"(?:passw(?:or)?d|passphrase|pwd|secret(?!ar)|token|api.?key|access.?key|private.?key|credential)(?:s|[_-]\w+)?[\"']?\s*(?:[=:]+>?|\b(?:is|was)\b)\s*[\"']?$", re.I)
#: What stands in the place of a value: types, states, references to variables, calls, masks.
STAND_IN = re.compile(r"(?:null|none|nil|true|false|undefined|required|optional|string|str|text|bytes|int|hidden|missing|empty|invalid|expired|wrong|not|the|an?|your|my|no|yes|in|to|for)\W*|[*x.\-_•]+|<.*>|\[.*\]|\$.*|%\w+%|\{.*\}|[\w.]+[(\[].*|(?:self|os|process|config|settings|env|args)\..*", re.I)
PATH = re.compile(r"/[\w.\-]*/|^/|\.\w{2,4}$")

#: Common words and parts of identifiers, for dictionary coverage.
DICTIONARY = """access account action address admin agent alpha apple application archive array article audio author backup
    balance banner basic batch beta binary block board book branch bucket buffer build button cache camera cancel card
    center change channel chapter client cloud cluster code color column comment commit common company config connect
    content control copy count country create current custom data database date default delete deploy design detail
    device direct display document domain download draft edit email empty engine english error event example export
    field file filter final first folder footer form format frame front function game gateway general global group
    handler header health height hello history home house image import index input install item java kernel label
    language layout level library license light limit line link list local location login machine main manager market
    master media member memory menu message method mobile model module monitor name native network news node north
    number object office open option order output package page panel parent partner path payment phone photo picture
    platform player plugin point policy post power press price print private process product profile program project
    public python query queue random reader record release report request reset resource response result return review
    right root route sample screen script search section secure select send server service session setting setup
    shared simple single site size social source south space special staff standard start state static status step
    storage store stream string style submit support system table target task team template test text theme thread
    time title token tools topic track training transfer type update upload user value version video view visit
    widget window world""".split()
KNOWN = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
VOWELS = np.frombuffer(b"aeiou", np.uint8)
KINDS = np.array([0 if 48 <= c < 58 else 1 if 65 <= c < 91 else 2 if 97 <= c < 123 or c > 127 else 3 for c in range(256)])


def features(value: str, before: str, after: str) -> list[float]:
    """What the forest reads of one candidate and the text around it."""
    codes = np.frombuffer(value.encode(), np.uint8)
    kinds, near = KINDS[codes], before + " " + after
    vowels = np.isin(codes | 32, VOWELS)
    shares = np.bincount(kinds, minlength=4) / len(kinds)
    words = KNOWN.findall(value.lower())
    return [
        float(len(value)),
        float((np.diff(kinds) != 0).sum() / max(1, len(kinds) - 1)),
        float((np.diff(vowels) != 0).sum() / max(1, len(kinds) - 1)),
        *shares.tolist(),
        len(np.unique(codes)) / min(len(codes), 40),
        float(re.fullmatch(r"[0-9a-fA-F\-]+", value) is not None),
        sum(map(len, words)) / len(value),
        float(PATH.search(value) is not None or before.endswith(("/", "\\", "."))) + float(re.match(r"[./]\w", after) is not None),
        float(SECRET_WORDS.search(before) is not None),
        float(NAME_WORDS.search(before) is not None),
        float(SAMPLE_WORDS.search(value) is not None or SAMPLE_WORDS.search(near) is not None),
        float(ASSIGNED.search(before) is not None),
        float(NAMED.search(before) is not None),
        float(STAND_IN.fullmatch(value) is not None),
        float(" " in value),
    ]


def _values(text: str) -> set[tuple[int, int]]:
    """Where the values after assignments stand.

    Of bare values inside each other, as in ``a=b:c:d``, the longest and the
    shortest count, so that their total length grows with the text only.
    """
    spans: set[tuple[int, int]] = set()
    bare: dict[int, list[int]] = {}
    stops, stop = STOP.finditer(text), -1
    for given in GIVEN.finditer(text):
        if m := QUOTED.match(text, given.end()):
            spans.add(m.span(m.lastindex))
        elif m := BARE.match(text, given.end()):
            while stop <= m.start(1):
                stop = next(stops).start()  # the end of the text is one
            bare.setdefault(stop, []).append(m.start(1))
    return spans | {(start, end) for end, starts in bare.items() for start in (starts[0], starts[-1])}


def candidates(text: str | None) -> Iterator[tuple[int, int, list[float]]]:
    """``(start, length, features)`` of every candidate, offsets in characters; some may overlap."""
    text = text or ""
    spans = {m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m.group()) and re.search("[A-Za-z]", m.group())}
    spans |= _values(text)
    for start, end in sorted(spans):
        around = text[max(0, start - BEFORE) : start], text[end : end + AFTER]
        yield start, end - start, features(text[start:end], *around)


def apart(found: list[dict]) -> list[dict]:
    """Candidates that do not overlap, in order: likely secrets first, then longer ones."""
    kept: list[dict] = []
    for c in sorted(found, key=lambda c: (c["score"] < LIKELY, -c["length"], c["start"])):
        at = bisect_left(kept, c["start"], key=lambda k: k["start"])
        if (at == 0 or kept[at - 1]["start"] + kept[at - 1]["length"] <= c["start"]) and (at == len(kept) or c["start"] + c["length"] <= kept[at]["start"]):
            kept.insert(at, c)
    return kept


@dataclass
class Tree:
    """A binary tree in arrays; a leaf has feature -1 and its share of secrets as value."""

    feature: np.ndarray
    value: np.ndarray
    below: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), int)
        while (inner := self.feature[at] >= 0).any():
            here = at[inner]
            at[inner] = self.below[here] + (rows[inner, self.feature[here]] > self.value[here])
        return self.value[at]


def grow(rows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, depth: int = 10, least: int = 3) -> Tree:
    """One tree: each node splits where the Gini impurity of a random half of the features falls most."""
    feature, value, below, todo = [0], [0.0], [0], [(0, np.arange(len(rows)), depth)]
    while todo:
        node, own, left = todo.pop()
        y = labels[own]
        feature[node], value[node] = -1, float(y.mean())
        if not left or len(own) < 2 * least or y.min() == y.max():
            continue
        best = (len(own) * y.mean() * (1 - y.mean()) - 1e-9, -1, 0.0)
        for f in rng.choice(rows.shape[1], rows.shape[1] // 2, replace=False):
            order = np.argsort(rows[own, f], kind="stable")
            x, ones = rows[own[order], f], np.cumsum(y[order])
            n = np.arange(1, len(x))
            impure = ones[:-1] * (1 - ones[:-1] / n) + (ones[-1] - ones[:-1]) * (1 - (ones[-1] - ones[:-1]) / (len(x) - n))
            impure[(x[1:] == x[:-1]) | (n < least) | (len(x) - n < least)] = np.inf
            if len(impure) and impure.min() < best[0]:
                k = int(impure.argmin())
                best = (impure[k], f, (x[k] + x[k + 1]) / 2)
        if best[1] >= 0:
            feature[node], value[node], below[node] = best[1], best[2], len(feature)
            right = rows[own, best[1]] > best[2]
            for side in (own[~right], own[right]):
                todo.append((len(feature), side, left - 1))
                feature.append(0), value.append(0.0), below.append(0)
    return Tree(np.array(feature), np.array(value), np.array(below))


def fit(findings: Iterable[tuple[str, str, str, int]], trees: int = 40, most: int = 20_000) -> list[Tree]:
    """A forest from labelled findings ``(before, value, after, secret)``; at most ``most`` of them are used."""
    findings = list(findings)
    rng = np.random.default_rng(17)
    if len(findings) > most:
        findings = [findings[i] for i in np.sort(rng.choice(len(findings), most, replace=False))]
    rows = np.array([features(value, before[-BEFORE:], after[:AFTER]) for before, value, after, _ in findings])
    labels = np.array([secret for *_, secret in findings], float)
    return [grow(rows[own], labels[own], rng) for own in (rng.integers(0, len(rows), len(rows)) for _ in range(trees))]


def starter_findings(each: int = 120, seed: int = 29) -> list[tuple[str, str, str, int]]:
    """Made-up labelled findings: ``each`` of every shape below, in plain prose, code and tables."""
    rng = random.Random(seed)
    hexa, upper, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def some(letters, low, high=None):
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high or low)))

    def word(low=2, high=9):
        return "".join(rng.choice("bcdfghlmnprstvz") + rng.choice("aeiou") for _ in range(rng.randint(low, high) // 2 + 1))

    def prose():
        return " ".join(word() for _ in range(5)) + rng.choice([" ", ", ", ". ", "\n", " | "])

    def name(*names):
        return rng.choice(names) + rng.choice(["=", ": ", " = \"", "=\"", "\": \""])

    def password():
        signs = list(some(mixed, 3, 14) + some("!#$%&*+?@^~.:-=", 1, 4))
        rng.shuffle(signs)
        return rng.choice(["".join(signs), some(mixed, 5, 11), word(5, 9) + some("0123456789", 1, 4), word(6, 14), some(mixed[:52], 16, 40)])

    named = "password", "passwd", "pwd", "db_password", "secret", "api_key", "Password", "token"
    shapes = [
        (1, lambda: (prose() + name(*named), password())),
        (1, lambda: (prose() + name(*named), password())),
        (1, lambda: (prose() + rng.choice(["password is ", "the password was ", "passphrase: "]), password())),
        (1, lambda: (prose() + f"postgres://{word()}:", password() + "@" + word())),
        (0, lambda: (prose() + rng.choice(["secret ", "token ", "password ", "bearer ", "secrets "]), rng.choice([word(), rng.choice(DICTIONARY)]))),
        (0, lambda: (prose() + word() + rng.choice([": ", " = ", "=", ":", ": \""]), rng.choice([word(), rng.choice(DICTIONARY), word().capitalize(), some("0123456789", 1, 6)]))),
        (0, lambda: (prose() + word() + rng.choice([": ", " = ", "=", ": \""]), rng.choice([word() + "(" + word() + ")", word() + "." + word(), " ".join(word() for _ in range(4)), password()]))),
        (0, lambda: (prose() + some("0123456789", 1, 2) + ":", some("012345", 2))),
        (0, lambda: (prose() + name(*named), rng.choice(["null", "None", "string", "required", "********", "<password>", "${PASSWORD}", "$TOKEN", "get_secret()", "os.environ", "the", "your"]))),
        (1, lambda: (prose(), rng.choice(["AKIA", "ASIA"]) + some(upper, 16))),
        (1, lambda: (prose() + name("aws_key", "access_key", "key"), rng.choice(["AKIA", "ASIA"]) + some(upper, 16))),
        (1, lambda: (prose() + name("password", "passwd", "pwd", "db_password"), some(rng.choice([hexa, mixed]), 12, 24))),
        (1, lambda: (prose() + name("token", "auth_token", "secret", "api_key", "client_secret"), some(rng.choice([hexa, mixed]), 24, 64))),
        (1, lambda: (prose(), rng.choice(["ghp_", "sk_live_", "xoxb-", "glpat-"]) + some(mixed, 24, 40))),
        (1, lambda: (prose() + "Authorization: Bearer ", some(mixed + "-_", 40, 120))),
        (0, lambda: (prose() + name("commit", "sha256", "md5", "checksum", "etag", "revision"), some(hexa, rng.choice([12, 32, 40, 64])))),
        (0, lambda: (prose(), some(hexa, rng.choice([16, 32, 40, 64])))),
        (0, lambda: (prose() + rng.choice(["", "id: ", "uuid="]), "-".join(some(hexa, n) for n in (8, 4, 4, 4, 12)))),
        (0, lambda: (prose() + rng.choice(["", "/", "https://", "src/"]), "/".join([*(rng.choice(DICTIONARY) for _ in range(3)), some("0123456789", 1, 5)]))),
        (0, lambda: (prose(), "_".join([rng.choice(DICTIONARY), rng.choice(DICTIONARY), word(), some("0123456789", 1, 4)]))),
        (0, lambda: (prose(), "".join(rng.choice(DICTIONARY).capitalize() for _ in range(3)) + some("0123456789", 1, 3))),
        (0, lambda: (prose(), word(12, 20) + some("0123456789", 1, 4))),
        (0, lambda: (prose(), (word(12, 20) + some("0123456789", 1, 4)).upper())),
        (0, lambda: (prose() + name("password", "token", "api_key"), rng.choice(["your-token-here-1", "changeme12345", "example-key-0001", "xxxxxxxxxxxxxxx1"]))),
        (0, lambda: (prose(), f"20{some('012', 2)}-0{some('123456789', 1)}-1{some('0123456789', 1)}T{some('01', 2)}-{some('012345', 2)}-00Z")),
    ]
    return [(*made(), rng.choice([" ", "\" ", ", ", ".\n", "### "]) + prose(), secret) for secret, made in shapes for _ in range(each)]


def _judged(batches: Iterator[pa.RecordBatch], forest: list[Tree], text: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
    for batch in batches:
        texts = batch.column(text)
        found = [(i, *c) for i in range(len(texts)) for c in candidates(texts[i].as_py())]
        scores = []
        if found:
            rows = np.array([c[3] for c in found])
            scores = np.mean([tree.predict(rows) for tree in forest], axis=0)
        lists = [[] for _ in range(len(texts))]
        for (i, start, length, _), score in zip(found, scores, strict=True):
            lists[i].append({"start": start, "length": length, "score": float(score)})
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([apart(x) for x in lists], kind)], [*map(str, range(batch.num_columns)), "found"])


def scan(docs: DataFrame, forest: list[Tree], into: str = "candidates") -> DataFrame:
    """``docs`` with a column ``into``: every candidate of the whole ``text`` with its probability of being a secret.

    ``start`` and ``length`` count characters.  Null and empty texts have no
    candidates.  A column already named ``into`` is replaced; all others pass
    through unchanged.
    """
    docs = docs.drop(into)
    step = partial(_judged, forest=forest, text=docs.columns.index("text"))
    return docs.mapInArrow(step, widened(docs, into, FOUND))


def redacted(scanned: DataFrame, threshold: float = 0.5, mark: str = "[SECRET]", found: str = "candidates") -> DataFrame:
    """The scanned documents with every candidate of at least ``threshold`` replaced by ``mark`` in ``text``.

    Texts without one stay byte for byte as they are.  The scan's column is dropped.
    """
    secrets = F.filter(found, lambda c: c.score >= threshold)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    done = F.aggregate(secrets, start, lambda so, c: F.struct(
        F.concat(so.text, F.substring("text", so.end + 1, c.start - so.end), F.lit(mark)).alias("text"), (c.start + c.length).alias("end")))
    text = F.when(F.size(secrets) == 0, F.col("text")).otherwise(F.concat(done.text, F.substring("text", done.end + 1, F.length("text"))))
    return scanned.withColumn("text", text).drop(found)
