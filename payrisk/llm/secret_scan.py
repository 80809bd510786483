"""Secrets in text: known forms, and values in a credential's place that are hard to guess.

Known forms are assignments to names like ``password`` or ``token``, cloud access keys and
long hexadecimal strings.  Beside them, the value next to any word that announces a
credential is taken apart into dictionary words, dates, repeats, keyboard walks and plain
characters, so that guessing the parts in turn costs least.  When even that cheapest way needs many
guesses, the value is a secret; when few do, it is an ordinary word.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Known forms in the order in which spans at one place are listed: pattern, group whose
#: length counts, least length.
FORMS = {"assign": (ASSIGN, 2, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}
HEX_RUN = re.compile("[0-9a-f]{24}[0-9a-f]*")
#: Words that announce a credential, with what may stand between them and the value.  The value
#: itself is only looked at, so that words inside it can announce another one.  A value without
#: quotes ends at the next STOP, which a long stretch of text is searched for once.
CONTEXT = re.compile(
    r"""(?:(?:password|passwd|passphrase|passcode|pwd|secret(?:[_ -]?key)?|token|api[_ -]?key|credentials?|private[_ -]?key"""
    r"""|access[_ -]?key|client[_ -]?key|auth(?:orization)?|bearer|login|pin)"""
    r"""(?:["']?\x20*(?:[:=]|\x20is\x20)\x20*|\x20+(?==))(?:["']?(?:bearer|basic|token)\x20+)?|\bbearer\x20+)"""
    r"""(?:(?="([^\s"]{6,})")|(?='([^\s']{6,})')|["'=]*()(?=[^\s"'<>|,;]{6}))""",
    re.IGNORECASE | re.ASCII,
)
STOP = re.compile(r"""[\s"'<>|,;]|\Z""", re.ASCII)
#: Guesses, as a power of ten, from which a value counts as a secret.
SECRET_GUESSES = 10.0
#: Common parts of passwords and of prose in credential contexts, commonest first.
WORDS = (
    "password pass admin user login secret token key test example changeme welcome letmein master root guest default "
    "monkey dragon shadow sunshine princess football baseball iloveyou hello love money summer winter spring autumn "
    "access public private server client system data base name mail home work this that with from your none null true "
    "false value string required invalid missing the and for you not are was has can http https www"
).split()
RANK = {w: i + 1 for i, w in enumerate(WORDS)}
#: Letters and digits that stand for each other.
PLAIN = str.maketrans("@4301$5!7", "aaeoissit")
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEY = {(a, b) for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")

#: How many characters each kind offers, and what shows that a value has the kind.
KINDS = ((10, re.compile(r"\d")), (26, re.compile("[A-Z]")), (26, re.compile(r"[^\W\d_A-Z]")), (33, re.compile(r"[\W_]")))
#: Letters that can be one word of a text or name, and what joins or ends such words.
WORD = re.compile(r"[^\W\d_]?[^\W\d_A-Z]{2,19}|[A-Z]{3,20}")
JOINT = re.compile(r"[\W_]{0,3}")
CONSONANTS = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}")


def _words(value: str) -> Iterator[tuple[int, int, float]]:
    """Parts (start, end, cost) that read as words: with vowels, and few consonants in a row.

    A word is one of some 100,000.  One that follows another, as in a name, path or phrase,
    adds little, and so do the signs after the last one.
    """
    last = None
    for found in WORD.finditer(value):
        low, (start, end) = found[0].lower(), found.span()
        vowels = len(low) - len(re.findall("[bcdfghjklmnpqrstvwxz]", low))
        if low in RANK or 4 * vowels >= len(low) and not CONSONANTS.search(low):
            yield start, end, 5.0
            if last is not None and JOINT.fullmatch(value, last, start):
                yield last, end, 0.7
            last = end
    if last is not None and last < len(value) and JOINT.fullmatch(value, last):
        yield last, len(value), 0.7


def guess_cost(value: str) -> float:
    """Power of ten of the guesses that the cheapest way to build ``value`` needs.

    ``best[i]`` is the least cost of the first i characters; each part that ends at i offers
    one way to get there.  A plain character is one of all that the value's kinds of characters
    offer; part lengths are bounded, so the cost of a value grows with its length only.
    """
    low = value.lower()
    plain = low.translate(PLAIN)
    known = {}
    for start in range(len(value)):
        if found := DATE.match(value, start):
            known.setdefault(found.end(), []).append((start, 4.5 if len(found[0]) > 4 else 2.1))
    for start, end, cost in _words(value):
        known.setdefault(end, []).append((start, cost))
    single = log10(sum(size for size, kind in KINDS if kind.search(value)) or 1)
    walk, same = 1, 1
    best = [0.0]
    for end in range(1, len(value) + 1):
        options = [best[end - 1] + single]
        if end > 1:
            walk = walk + 1 if (low[end - 2], low[end - 1]) in NEXT_KEY else 1
            same = same + 1 if low[end - 2] == low[end - 1] else 1
        if walk > 2:
            options.append(best[end - walk] + 1.7 + log10(walk))
        if same > 2:
            options.append(best[end - same] + single + log10(same))
        for size in range(3, min(end, 12) + 1):
            if rank := RANK.get(low[end - size : end]) or RANK.get(plain[end - size : end]):
                case = 0.0 if value[end - size + 1 : end].islower() else 0.6
                options.append(best[end - size] + log10(rank + 9) + case)
        for period in range(2, min(end // 2, 16) + 1):
            if value[end - period : end] == value[end - 2 * period : end - period]:
                options.append(best[end - period] + 0.5)
        options += [best[start] + cost for start, cost in known.get(end, ())]
        best.append(min(options))
    return best[-1]


def find_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Spans (start, end, kind) of the known forms, and those that the guess cost adds."""
    base = []
    if "=" in text or ":" in text:
        base += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= FORMS["assign"][2]]
    if "AKIA" in text:
        base += [(*m.span(), "access") for m in FORMS["access"][0].finditer(text) if len(m[0]) >= FORMS["access"][2]]
    base += [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    order = list(FORMS)
    base.sort(key=lambda s: (s[0], order.index(s[2])))
    starts, reach = [s[0] for s in base], list(accumulate((s[1] for s in base), max))
    added, done, stop = [], 0, -1
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        if start == end:
            if stop < start:
                stop = STOP.search(text, start).start()
            end = stop
        before = bisect_left(starts, end)
        taken = before > 0 and reach[before - 1] > start
        if start >= done and not taken and guess_cost(text[start:end]) >= SECRET_GUESSES:
            added.append((start, end, "guess"))
            done = end
    return base, added


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = [*FORMS, "guess"]
    for batch in batches:
        rows = []
        for text in batch["text"]:
            base, added = find_spans(text.as_py() or "")
            kinds = [s[2] for s in base]
            every = sorted(base + added, key=lambda s: (s[0], order.index(s[2])))
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            rows.append((*(kinds.count(k) for k in FORMS), digest, _listed(every), len(added)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [[]] * 6, [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()], strict=True))],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess"],
        )


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Per document the secrets of each kind, a digest of the known forms' spans, and all spans.

    A span is kind:start:end in characters, end exclusive, in order of start.  Null texts
    count as empty, and every row gives one row.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long"
    )


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document below ``root``."""
    return scan_secrets(read_table(spark, root, "documents"))
