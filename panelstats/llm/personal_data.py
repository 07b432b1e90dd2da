"""Finding personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find the usual forms. Other forms, such as a phone number without its plus or an address
spelt with "at" and "dot", are found by a semi-Markov conditional random field: it scores whole
stretches of text by what they hold and what stands around them, and a search over all ways to cut
a passage into such stretches and plain text picks boundaries and kinds together.

The model needs no labelled texts. It learns from places in the corpus at which personal data in
unusual forms, or harmless numbers such as dates and order numbers, are put for training.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import draw, ship_package

KINDS = ("email", "ip", "card", "phone")
# Texts from which places for training are drawn, and the number of places.
SAMPLED_TEXTS = 1_000
TRAINING_PASSAGES = 2_000
# The most tokens that one find may have.
LONGEST = 17

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never starts inside a run of digits, and possessive repeats keep the search linear.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS, _DIGITS = re.compile(r"[^0-9]+"), re.compile(r"[0-9]+")

_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
# At least seven digits, or four groups, with little between them.
_DIGITS_CLOSE = re.compile(
    r"[0-9](?:[^A-Za-z0-9]{0,3}[0-9]){6,}"
    r"|[0-9]{1,3}(?:[^A-Za-z0-9]{1,2}(?:dot|DOT)?[^A-Za-z0-9]{0,2}[0-9]{1,3}){3,}"
)
_REST_OF_ADDRESS = (
    r"[^A-Za-z0-9]{1,2}[A-Za-z0-9-]+(?:[^A-Za-z0-9]{1,2}(?:dot|DOT)[^A-Za-z0-9]|\.[A-Za-z])"
)
_HINTS = {
    "at": re.compile(r"at(?<![A-Za-z0-9]at)" + _REST_OF_ADDRESS),
    "AT": re.compile(r"AT(?<![A-Za-z0-9]AT)" + _REST_OF_ADDRESS),
    "@": re.compile(r"@"),
}
_AT_WORDS, _DOT_WORDS = frozenset(["@", "at", "AT"]), frozenset([".", "dot", "DOT"])

# Words before a number that say what it is.
CUES = {
    "phone": "phone tel telephone call mobile fax cell whatsapp sms dial",
    "card": "card visa mastercard amex credit debit payment pan",
    "ip": "ip host server address client gateway",
    "email": "mail email contact write reach",
    "harmless": "order invoice isbn version date ticket serial id no total population page",
}
_CUE_OF = {word: kind for kind, names in CUES.items() for word in names.split()}
_LAST_WORDS = re.compile(r"([A-Za-z]+)[^A-Za-z0-9]*(?:(?:is|no|number|to|at|me)[^A-Za-z0-9]*)?$")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    start = 0
    at = text.find("@")
    while at >= 0:
        first = at
        while first > start and text[first - 1] in _LOCAL:
            first -= 1
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        start = domain.end() if domain else at + 1
        if domain:
            yield first, start
        at = text.find("@", start)


def pattern_finds(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by start and then kind; code points."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _NO_DIGITS.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGITS.sub("", match[0])) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


# ---------------------------------------------------------------- whole-span features

FEATURES = (
    [f"digits_{n}" for n in range(7, 20)]
    + ["no_digits", "few_digits", "many_digits", "luhn", "octets", "four_groups"]
    + ["groups_phone", "groups_of_four", "group_long", "one_group", "groups_date"]
    + [f"has_{name}" for name in ("dash", "dot", "slash", "colon", "comma", "round", "square", "space")]
    + ["zero_first", "plus_first", "round_first", "sign_at", "word_at", "word_dot", "ends_short"]
    + ["letters", "letters_with_digits", "mixed_separators", "joined_alike", "joined_before", "joined_after"]
    + [f"cue_{kind}" for kind in CUES]
    + ["spelt_address", "always"]
)
_PLACE = {name: i for i, name in enumerate(FEATURES)}
_SIGNS = {"-": "dash", ".": "dot", "/": "slash", ":": "colon", ",": "comma", "(": "round",
          "[": "square", " ": "space"}
_SPELT_ADDRESS = re.compile(
    r"[A-Za-z0-9._-]+ ?(?:@|[\[(](?:at|AT)[\])]|(?<= )(?:at|AT)(?= )) ?[A-Za-z0-9-]+"
    r"(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )[A-Za-z0-9-]+)+"
)


def features(text: str, start: int, end: int) -> list[int]:
    """Places in ``FEATURES`` of what holds for ``text[start:end]`` as one whole."""
    span = text[start:end]
    groups = [x for x in _NO_DIGITS.split(span) if x]
    digits = "".join(groups)
    n, sizes = len(digits), [len(x) for x in groups]
    held = ["always"]
    if 7 <= n < 20:
        held.append(f"digits_{n}")
    else:
        held.append("no_digits" if not n else "few_digits" if n < 7 else "many_digits")
    if 14 <= n <= 19 and passes_luhn(digits):
        held.append("luhn")
    if len(groups) == 4:
        held.append("four_groups")
        if all(len(x) <= 3 and int(x) <= 255 for x in groups):
            held.append("octets")
    if len(groups) == 1:
        held.append("one_group")
    if len(groups) >= 3 and all(size <= 4 for size in sizes) and sizes[-1] >= 2 and n <= 13:
        held.append("groups_phone")
    if len(groups) >= 3 and sizes[:-1] == [4] * (len(groups) - 1):
        held.append("groups_of_four")
    if len(groups) >= 3 and (sizes[:3] == [4, 2, 2] or sizes[:3] == [2, 2, 4]):
        held.append("groups_date")
    if max(sizes, default=0) > 5:
        held.append("group_long")
    if len(groups) > 2 and len(set(_DIGITS.split(span.lstrip("+("))[1:-1])) == 1:
        held.append("joined_alike")
    signs = {x for x in span if x in _SIGNS}
    held += [f"has_{_SIGNS[x]}" for x in signs]
    if len(signs - {" ", "("}) > 1:
        held.append("mixed_separators")
    if span[0] in "0+(":
        held.append({"0": "zero_first", "+": "plus_first", "(": "round_first"}[span[0]])
    letters = any(x.isalpha() for x in span)
    if letters:
        held.append("letters_with_digits" if n else "letters")
        if "@" in span:
            held.append("sign_at")
        lowered = span.lower()
        if " at " in lowered or "at]" in lowered or "at)" in lowered:
            held.append("word_at")
        if " dot " in lowered or "dot]" in lowered or "dot)" in lowered:
            held.append("word_dot")
        if 2 <= len(re.split(r"[^A-Za-z]", span)[-1]) <= 4:
            held.append("ends_short")
        if _SPELT_ADDRESS.fullmatch(span):
            held.append("spelt_address")
    if re.search(r"[0-9@][^A-Za-z0-9\s]?$", text[max(0, start - 2) : start]):
        held.append("joined_before")
    if re.match(r"[^A-Za-z0-9\s]?[0-9@]", text[end : end + 2]):
        held.append("joined_after")
    before = _LAST_WORDS.search(text[max(0, start - 30) : start])
    if before and (cue := _CUE_OF.get(before[1].lower())):
        held.append(f"cue_{cue}")
    return [_PLACE[x] for x in held]


def candidates(text: str, first: int, last: int) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of tokens of ``text[first:last]`` and its possible finds.

    A find is (first token, last token exclusive, start, end). It is either a number, with seven
    digits or four groups and no words but "dot", or an address: words with an "at" and, after it, a
    dot. It ends with a letter or digit and stays within a line.
    """
    tokens = [m.span() for m in _TOKEN.finditer(text, first, last)]
    words = [text[a:b] for a, b in tokens]
    found = []
    for i, word in enumerate(words):
        if not (word.isascii() and (word.isalnum() or word in "+(")):
            continue
        digits = groups = 0
        number, at, dot = True, False, False
        for j in range(i, min(i + LONGEST, len(words))):
            word = words[j]
            if word in "\r\n":
                break
            if not (word.isascii() and word.isalnum()):
                at = at or word == "@"
                dot = dot or (at and word == ".")
                continue
            if word.isdigit():
                digits += len(word)
                groups += 1
            else:
                number = number and word in _DOT_WORDS
                dot = dot or (at and word in _DOT_WORDS)
                at = at or (j > i and word in _AT_WORDS)
            if (number and (digits >= 7 or groups >= 4)) or (dot and word not in _DOT_WORDS):
                found.append((i, j + 1, tokens[i][0], tokens[j][1]))
            elif not number and j - i > 8 and not at:
                break
    return len(tokens), found


@dataclass
class SpanModel:
    """Weights of every feature for every kind; plain text has the score 0."""

    weights: np.ndarray

    def finds(self, text: str, first: int, last: int, least: float) -> list[tuple]:
        """(kind, start, end, score) of the best cut of ``text[first:last]``."""
        n, spans = candidates(text, first, last)
        if not spans:
            return []
        scores = np.array(
            [self.weights[features(text, a, b)].sum(axis=0) for _, _, a, b in spans]
        )
        kinds, scores = scores.argmax(axis=1), scores.max(axis=1)
        ending: dict[int, list[int]] = {}
        for at, (_, j, _, _) in enumerate(spans):
            ending.setdefault(j, []).append(at)
        total, choice = [0.0] * (n + 1), [-1] * (n + 1)
        for j in range(1, n + 1):
            total[j] = total[j - 1]
            for at in ending.get(j, ()):
                if scores[at] >= least and total[spans[at][0]] + scores[at] > total[j]:
                    total[j], choice[j] = total[spans[at][0]] + scores[at], at
        found, j = [], n
        while j > 0:
            at = choice[j]
            if at >= 0:
                found.append((KINDS[kinds[at]], *spans[at][2:], float(scores[at])))
            j = spans[at][0] if at >= 0 else j - 1
        return found[::-1]


# ---------------------------------------------------------------- training


def _number(rng: random.Random, n: int) -> str:
    return str(rng.randint(1, 9)) + "".join(rng.choices("0123456789", k=n - 1))


def _card(rng: random.Random, fits: bool) -> str:
    stem = _number(rng, 15)
    check = next(d for d in "0123456789" if passes_luhn(stem + d))
    return stem + (check if fits else str((int(check) + rng.randint(1, 9)) % 10))


def unusual_form(rng: random.Random, kind: str, names: list[str]) -> str:
    """Invented personal data of a kind, written as the patterns don't expect it."""
    if kind == "email":
        user, host = rng.choice(names), rng.choice(names)
        user += rng.choice(["", ".", "_"]) + rng.choice(["", _number(rng, 2)]) if rng.random() < 0.5 else ""
        user = user.rstrip("._") or "name"
        end = rng.choice(["com", "org", "net", "de", "fr", "es", "io"])
        at, dot = rng.choice(
            [(" at ", " dot "), ("[at]", "[dot]"), (" [at] ", " [dot] "), ("(at)", "(dot)"),
             (" @ ", "."), (" at ", "."), (" (at) ", ".")]
        )
        return f"{user}{at}{host}{dot}{end}"
    if kind == "ip":
        parts = [str(rng.randint(1, 255)) for _ in range(4)]
        return rng.choice(["[.]", " . ", "(.)", "[dot]"]).join(parts)
    if kind == "card":
        number = _card(rng, True)
        return rng.choice([".", "/", "_", " - ", "  "]).join(
            number[i : i + 4] for i in range(0, 16, 4)
        )
    a, b, c = _number(rng, 3), _number(rng, 3), _number(rng, 4)
    return rng.choice(
        [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a} {b}{c}",
         f"0{a}/{b}{c}", f"00{rng.randint(1, 99)} {a} {b} {c}", f"({a}){b}-{c}",
         f"0{rng.randint(1, 9)} {_number(rng, 2)} {_number(rng, 2)} {_number(rng, 2)} {_number(rng, 2)}"]
    )


def harmless_number(rng: random.Random) -> str:
    """An invented number that is no personal data."""
    year, month, day = rng.randint(1900, 2039), rng.randint(1, 12), rng.randint(1, 28)
    hour, minute = rng.randint(0, 23), rng.randint(0, 59)
    n = rng.randint(7, 19)
    return rng.choice(
        [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month:02}/{day:02}/{year}",
         f"{year}-{month:02}-{day:02} {hour:02}:{minute:02}:{day:02}",
         f"{year}{month:02}{day:02}", _number(rng, n), _card(rng, False),
         f"{rng.randint(1, 999)},{_number(rng, 3)},{_number(rng, 3)}",
         f"{rng.randint(1, 999)}.{_number(rng, 3)}.{_number(rng, 3)},{_number(rng, 2)}",
         f"{year}-{year + 3}, {year + 5}", f"978-{rng.randint(0, 9)}-{_number(rng, 5)}-{_number(rng, 3)}-{rng.randint(0, 9)}",
         f"{rng.randint(0, 9)}.{_number(rng, 9)}", " ".join(_number(rng, rng.randint(1, 3)) for _ in range(6)),
         f"{_number(rng, 4)}, {_number(rng, 4)}, {_number(rng, 4)}", f"{_number(rng, 5)}-{_number(rng, 4)}",
         f"{_number(rng, 2)} at {_number(rng, 2)}.5", f"@{_number(rng, 8)}", f"{_number(rng, 8)}!!",
         f"{rng.randint(0, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 9999)}.{_number(rng, 5)}"]
    )


def training_passages(texts: list[str], count: int, seed: int = 1) -> list[tuple]:
    """(passage, kind or None, start, end) with invented data at places of ``texts``."""
    rng = random.Random(seed)
    words = [w for t in texts for w in re.findall(r"[a-z]{3,9}", t[:2000])] or ["name", "mail"]
    passages = []
    for _ in range(count):
        before = after = ""
        if texts:
            text = rng.choice(texts)
            at = rng.randint(0, len(text))
            before, after = text[max(0, at - 40) : at], text[at : at + 40]
            before = before[: before.rfind(" ") + 1]
            after = after[after.find(" ") :] if " " in after else ""
        kind = rng.choice([*KINDS, None, None, None, None])
        cue = rng.choice(["", "", CUES[kind or "harmless"]])
        if cue:
            before += rng.choice(cue.split()) + rng.choice([" ", ": ", " is ", " no. "])
        if kind is None and rng.random() < 0.25:
            at = rng.choice(["at", "at the", "at a"])
            middle = f"{rng.choice(words)} {at} {rng.choice(words)}{rng.choice([' ', '. '])}{rng.choice(words)}"
        else:
            middle = unusual_form(rng, kind, words) if kind else harmless_number(rng)
        after = rng.choice(["", "", ".", ",", "!!"]) + after
        passages.append(
            (before + middle + after, kind, len(before), len(before) + len(middle))
        )
    return passages


def _log_sum(parts: np.ndarray, axis) -> np.ndarray:
    top = parts.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(parts - top).sum(axis=axis))


def train(texts: list[str], count: int = TRAINING_PASSAGES, steps: int = 150) -> SpanModel:
    """Fit the field to invented data at places of ``texts`` by its conditional likelihood.

    The gradient compares how often each feature occurs in the right cuts with how often it is
    expected over all cuts of every passage. Without texts the invented data stand alone.
    """
    held, right, wheres, longest = [], [], [], 0
    for at, (text, kind, start, end) in enumerate(training_passages(texts, count)):
        n, spans = candidates(text, 0, len(text))
        longest = max(longest, n)
        for i, j, a, b in spans:
            row = np.zeros(len(FEATURES), np.float32)
            row[features(text, a, b)] = 1
            held.append(row)
            wheres.append((at, i, j))
            right.append([(a, b) == (start, end) and kind == k for k in KINDS])
    x, gold = np.array(held), np.array(right, np.float32)
    passage, first, last = np.array(wheres).T
    ends = [np.nonzero(last == j)[0] for j in range(longest + 1)]
    starts = [np.nonzero(first == i)[0] for i in range(longest + 1)]
    weights = np.zeros((len(FEATURES), len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(steps):
        scores = x @ weights
        whole = _log_sum(scores, 1)
        # Sums over all cuts of what lies before and after each token boundary.
        before, after = np.zeros((count, longest + 1)), np.zeros((count, longest + 1))
        for j in range(1, longest + 1):
            before[:, j] = before[:, j - 1]
            at = ends[j]
            np.logaddexp.at(before[:, j], passage[at], before[passage[at], first[at]] + whole[at])
        for i in range(longest - 1, -1, -1):
            after[:, i] = after[:, i + 1]
            at = starts[i]
            np.logaddexp.at(after[:, i], passage[at], after[passage[at], last[at]] + whole[at])
        outside = before[passage, first] + after[passage, last] - before[passage, -1]
        expected = np.exp(outside[:, None] + scores)
        gradient = x.T @ (gold - expected) / count - 1e-4 * weights
        squares += gradient**2
        weights += 0.5 * gradient / np.sqrt(squares)
    return SpanModel(weights)


# ---------------------------------------------------------------- scanning


def passages_to_search(text: str) -> list[tuple[int, int]]:
    """Stretches of a text in which data in unusual forms may lie, without overlaps."""
    hints = [m.span() for m in _DIGITS_CLOSE.finditer(text)]
    for sign, hint in _HINTS.items():
        if sign in text:
            hints += [m.span() for m in hint.finditer(text)]
    found: list[list[int]] = []
    for start, end in sorted(hints):
        start, end = max(0, start - 30), min(len(text), end + 40)
        while start and text[start - 1].isalnum() and text[start - 1].isascii():
            start -= 1
        while end < len(text) and text[end].isalnum() and text[end].isascii():
            end += 1
        if found and start <= found[-1][1]:
            found[-1][1] = max(end, found[-1][1])
        else:
            found.append([start, end])
    return [(a, b) for a, b in found]


def scan(text: str, model: SpanModel, least: float) -> list[tuple]:
    """(kind, start, end, score) of all finds, by start and then kind; patterns' have no score."""
    base = pattern_finds(text)
    found = [(*x, None) for x in base]
    for first, last in passages_to_search(text):
        # What the patterns found stays as it is; the field decides about the text between.
        at = first
        for _, start, end in [x for x in base if x[2] > first and x[1] < last] + [("", last, last)]:
            if start > at:
                found += model.finds(text, at, start, least)
            at = max(at, end)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


SPAN = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)


def find_personal_data(
    documents: DataFrame,
    least: float = 4.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document with its ``spans``: kind, start, end (exclusive) and score.

    Positions count code points. Pattern finds have no score. Those of the model have one of at
    least ``least``, the logarithm of how much likelier than plain text they are; they never
    overlap a pattern find. Null and empty texts have no spans; rows with null or repeated ids are
    searched like all others, and other columns are ignored.

    The model is trained on places in 1,000 texts, drawn by a hash of the text.
    """
    ship_package(documents.sparkSession)
    columns = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    drawn = draw(columns.where("text <> ''").select("text"), F.xxhash64("text"), SAMPLED_TEXTS)
    # Places for training are short, so the beginning of a very long text offers enough of them.
    sample = drawn.select(F.substring("text", 1, 20_000).alias("text")).collect()
    model = train(sorted(row["text"] for row in sample))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(SPAN.names, x)) for x in scan(text.as_py() or "", model, least)]
                for text in batch.column(1)
            ]
            yield pa.record_batch(
                [batch.column(0), pa.array(spans, pa.list_(SPAN))], names=["doc_id", "spans"]
            )

    return columns.mapInArrow(
        search,
        "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>",
    )
