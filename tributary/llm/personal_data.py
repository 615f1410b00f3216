"""Personal data in text: exact rules for common kinds, and weak supervision for credentials and account numbers.

Emails, IP addresses, payment cards and phone numbers follow fixed rules. Candidates for the rest are longer strings with
digits, and whatever a trigger word announces, such as a short password, a PIN or an account number in groups: several labelers (patterns, a gazetteer of trigger words, the text just before) vote private, harmless or nothing on
each. Spark counts how often every combination of votes occurs; expectation-maximisation estimates from these counts
how reliable each labeler is and how likely each combination is private, and a logistic span classifier is trained on
those probabilities. Only the counts reach the driver, and their number is bounded by the possible combinations.

Defined results: null and empty texts have no spans; spans of different kinds may overlap; a candidate that touches a
fixed-rule span is left out, and so is a string that touches an announced value; without candidates to learn from, only the fixed rules apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import blobs, with_result

#: Kinds with a fixed rule, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
EXTRA = "credential"

RESULT = "array<struct<kind: string, start: int, stop: int>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}(?![A-Za-z0-9+/_=-])")
_HEX = re.compile(r"[0-9a-fA-F]+")
_ASSIGNED = re.compile(r"[A-Za-z_][\"']?\s?[=:]\s?[\"']?$")
#: Words that announce a credential or an account number.
TRIGGERS = frozenset(
    "account apikey auth bearer credential iban key konto login passport passwd password passwort pin pwd secret session "
    "signature ssn token".split()
)
_WORD = re.compile(r"[a-z]+")
_TRIGGER = re.compile(rf"(?<![A-Za-z])(?:{'|'.join(sorted(TRIGGERS))})(?![A-Za-z])", re.IGNORECASE | re.ASCII)
_PASSWORD = re.compile(r"pass(?:wd|word|wort)|pwd", re.IGNORECASE)
_SSN = r"[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9A-Za-z])"
_IBAN = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
_GROUPED = re.compile(f"{_SSN}|{_IBAN}")
_PIN = re.compile(r"(?i)(?<![a-z])pin(?![a-z])[^0-9]*$")
#: What may stand between a trigger word and its value, and the value: grouped, or up to the next space or delimiter.
_ANNOUNCED = re.compile(
    r"(?P<link>[\"']?(?:\s(?:code|is|ist|no|nr|number|nummer)\b\.?)?\s?(?:[=:]\s?)?[\"']?)"
    rf"(?P<value>{_SSN}|{_IBAN}|[^\s\"'<>&,;=:][^\s\"'<>&,;]{{2,1000}}[^\s\"'<>&,;.:)\]}}])"
)
#: What follows in a value that is longer still.
_REST = re.compile(r"[^\s\"'<>&,;]*")
_LONG = 1000


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walk from one @ to the next, so that a long run of letters is read only once."""
    done = 0
    for match in iter(lambda: _DOMAIN.search(text, done), None):
        at = start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        done = match.end() if start < at else at + 1
        if start < at:
            yield start, match.end()


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of the fixed kinds: leftmost and non-overlapping within a kind, sorted by start and kind."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def labeler_votes(text: str, start: int, stop: int) -> tuple[int, ...]:
    """1 for private, 0 for harmless, -1 for no opinion: by alphabet, mixture, trigger word, assignment, length and form."""
    value, before = text[start:stop], text[max(0, start - 24) : start]
    digits = sum(map(str.isdigit, value))
    trigger = any(word in TRIGGERS for word in _WORD.findall(before.lower()))
    assigned = _ASSIGNED.search(before)
    formed = _GROUPED.fullmatch(value) or value.isdigit() and len(value) <= 8 and _PIN.search(before)
    wordy = digits * 8 < len(value) or "-" in value.strip("-") and digits * 4 < len(value)
    return (
        1 if _HEX.fullmatch(value) and digits < len(value) else -1,
        (-1 if trigger and assigned else 0) if wordy else 1 if digits < len(value) else -1,
        1 if trigger else -1,
        1 if assigned or trigger and formed else 0,
        1 if len(value) >= 20 else -1,
        1 if trigger and formed else 0 if len(value) < 12 and not assigned else -1,
    )


def announced_values(text: str) -> Iterator[tuple[int, int]]:
    """Values of at least 4 characters next to a trigger word.

    A value without digits counts only if it is assigned to a password, or to another trigger word as in code: after
    an equals sign or in quotes.
    """
    lower = text.lower()
    if not any(word in lower for word in TRIGGERS):
        return
    done = 0
    for trigger in _TRIGGER.finditer(text):
        found = _ANNOUNCED.match(text, trigger.end()) if trigger.start() >= done else None
        if not found:
            continue
        link = found["link"]
        coded = "=" in link or ":" in link and (link[-1] in "\"'" or _PASSWORD.fullmatch(trigger[0]))
        if link and (coded or _DIGIT.search(found["value"])):
            start, done = found.span("value")
            if done - start > _LONG:
                rest = _REST.match(text, done)[0].rstrip(".:)]}")
                done += len(rest)
            yield start, done


def candidates(text: str, fixed: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Announced values, and other strings of at least 12 letters and digits with a digit, that touch no fixed span."""
    found = list(announced_values(text))
    if _DIGIT.search(text):
        at, announced = 0, len(found)
        for m in _CANDIDATE.finditer(text):
            while at < announced and found[at][1] <= m.start():
                at += 1
            if _DIGIT.search(m[0]) and (at == announced or m.end() <= found[at][0]):
                found.append(m.span())
    for start, stop in sorted(found):
        if not any(a < stop and start < b for _, a, b in fixed):
            yield start, stop, labeler_votes(text, start, stop)


def count_votes(docs: DataFrame, text: str = "text") -> list[tuple[tuple[int, ...], int]]:
    """How many candidates of all texts got each combination of votes."""

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = ((t or b"").decode() for t in blobs(column))
            yield pa.array([[list(v) for *_, v in candidates(t, fixed_spans(t))] for t in texts], pa.list_(pa.list_(pa.int32())))

    made, votes = with_result(docs.select(text), "votes", work, "array<array<int>>", text)
    counts = made.select(F.explode(votes).alias("votes")).groupBy("votes").count().collect()
    return sorted((tuple(row["votes"]), row["count"]) for row in counts)


def _encode(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes == 1, votes == 0]).astype(float)


def aggregate_votes(counts: list[tuple[tuple[int, ...], int]], rounds: int = 200) -> np.ndarray:
    """Probability that each combination of votes marks private data, by expectation-maximisation.

    Each labeler has, for private and for harmless strings, a chance of each vote. One pseudo-count for each vote
    keeps rare ones from deciding alone. Only the start trusts every labeler; from then on each counts as much as the
    others bear it out, and one that is always wrong counts the other way round.
    """
    votes, weight = np.array([v for v, _ in counts]), np.array([n for _, n in counts], float)
    trust = (votes == 1).sum(1) - 1.5 * (votes == 0).sum(1) - 0.5
    share = 1 / (1 + np.exp(-trust))
    options = np.stack([votes == option for option in (-1, 0, 1)], 2)
    for _ in range(rounds):
        log = []
        for part in (share, 1 - share):
            mass = np.einsum("n,nlo->lo", weight * part, options) + 1
            chance = np.log(mass / mass.sum(1, keepdims=True))
            log.append(np.log((weight @ part + 1) / (weight.sum() + 2)) + np.einsum("nlo,lo->n", options, chance))
        share = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return share


def fit(docs: DataFrame, text: str = "text") -> np.ndarray | None:
    """Weights of the span classifier: a ridge logistic regression on the votes, trained by Newton steps."""
    counts = count_votes(docs, text)
    if not counts:
        return None
    wanted = aggregate_votes(counts)
    rows, weight = _encode(np.array([v for v, _ in counts])), np.array([n for _, n in counts], float)
    weight /= weight.sum()
    model = np.zeros(rows.shape[1])
    for _ in range(50):
        given = 1 / (1 + np.exp(-np.clip(rows @ model, -30, 30)))
        slope = rows.T @ (weight * (wanted - given)) - 1e-3 * model
        bend = (rows * (weight * given * (1 - given))[:, None]).T @ rows + 1e-3 * np.eye(len(model))
        model += np.linalg.solve(bend, slope)
    return model


def private_spans(text: str, model: np.ndarray | None) -> list[tuple[str, int, int]]:
    """Fixed spans and the candidates that the classifier holds for private, by start."""
    fixed = fixed_spans(text)
    found = [] if model is None else list(candidates(text, fixed))
    if found:
        private = _encode(np.array([votes for *_, votes in found])) @ model > 0
        fixed += [(EXTRA, start, stop) for (start, stop, _), yes in zip(found, private, strict=True) if yes]
        fixed.sort(key=lambda span: (span[1], [*KINDS, EXTRA].index(span[0])))
    return fixed


def find_personal_data(docs: DataFrame, model: np.ndarray | None, text: str = "text") -> tuple[DataFrame, str]:
    """Add an array column with kind, start and stop (in characters) of all personal data; return its name too."""

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = (private_spans((t or b"").decode(), model) for t in blobs(column))
            yield pa.array([[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans] for spans in found], _ARROW)

    return with_result(docs, "personal_data", work, RESULT, text)


def masked(text: str, model: np.ndarray | None) -> str:
    """The text with every stretch of personal data replaced by its kind in angle brackets."""
    parts, done = [], 0
    for kind, start, stop in private_spans(text, model):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, stop)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, model: np.ndarray | None, text: str = "text") -> DataFrame:
    """Replace personal data in the text column; null stays null, and texts without any stay as they are."""

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([None if t is None else masked(t.decode(), model) for t in blobs(column)], pa.string())

    made, clean = with_result(docs, "masked", work, "string", text)
    return made.withColumn(text, F.col(clean)).drop(clean)
