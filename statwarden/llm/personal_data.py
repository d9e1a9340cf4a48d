"""Personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it is. A chain of transducers then
undoes common disguises: letters of other scripts that look Latin, digits
spelled as words, and "at" and "dot" in place of the signs. Each step keeps,
for every character it writes, the span of the source it came from, so whatever
is found in the rewritten text is reported where it stands in the source.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwarden.llm.common import read_documents
from statwarden.llm.top_level_domains import TOP_LEVEL_DOMAINS

KINDS = ("email", "ip", "card", "phone")
RESULT = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
Span = tuple[str, int, int]

_email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Digits are taken whole and from their first one on, so a long run of them is read once.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9]([\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_local = frozenset(string.ascii_letters + string.digits + "._%+-")
_digit = re.compile(r"[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁԛԝАВЕКМНОРСТУХІЈЅοανιρυκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdqwABEKMHOPCTYXIJSoavipukABEZHIKMNOPTYX",
)
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_names = "|".join(DIGIT_WORDS)
_spelled = re.compile(rf"(?<![^\W_])(?:{_names})(?:[ -](?:{_names}|[0-9]+))+(?![^\W_])", re.I)
_spelled_pair = re.compile(rf"(?:{_names})[ -](?:{_names}|[0-9])")
_host = r"[A-Za-z0-9-]+(?:(?:\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+|\.)[A-Za-z0-9-]+)+"
_address = re.compile(rf"(?<=[A-Za-z0-9])(?P<at>\s*[\[({{]\s*(?:at|@)\s*[\])}}]\s*|\s+at\s+|\s*@\s*)(?P<host>{_host})", re.I)
#: Words that no host is named by: "look at the dot in the middle" has no address.
_articles = frozenset(("a", "an", "the", "this", "that", "each", "every"))
_bracket = re.compile(r"[\[({]")
_dot = re.compile(r"\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+", re.I)
_local_dot = re.compile(rf"(?<=[A-Za-z0-9_%+-])(?:{_dot.pattern})(?=[A-Za-z0-9_%+-])", re.I)
_host_dot = re.compile(rf"{_dot.pattern}|\.", re.I)
_disguised_sign = re.compile(r"[\[({]\s*(?:at|@|dot|\.)\s*[\])}]|\sdot\s|\s@|@\s", re.I)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Emails, IP addresses, payment cards and phone numbers written out, by kind, then place."""
    found: list[Span] = []
    if "@" in text:
        done = 0
        while (at := text.find("@", done)) >= 0:
            start = at
            while start > done and text[start - 1] in _local:
                start -= 1
            match = _email.match(text, start)
            if match:
                found.append(("email", *match.span()))
            done = match.end() if match else at + 1
    if _digit.search(text):
        found += [("ip", *m.span()) for m in _ip.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for match in _card.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _phone.finditer(text) if 9 <= len(_digit.findall(m[0])) <= 15]
    return found


class Aligned:
    """A rewritten text, with the source span behind each of its characters (None: unchanged so far)."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, None, None

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], list[tuple[int, int, str]]]) -> None:
        """Replace parts of each match: ``write`` lists where a part begins and ends, and its one new character."""
        changes = [c for m in pattern.finditer(self.text) for c in write(m)]
        if not changes:
            return
        starts = self.starts if self.starts is not None else range(len(self.text))
        ends = self.ends if self.ends is not None else range(1, len(self.text) + 1)
        out, new_starts, new_ends, last = [], [], [], 0
        for a, b, new in changes:
            out += [self.text[last:a], new]
            new_starts += [*starts[last:a], *([starts[a]] * len(new))]
            new_ends += [*ends[last:a], *([ends[b - 1]] * len(new))]
            last = b
        self.text = "".join([*out, self.text[last:]])
        self.starts, self.ends = [*new_starts, *starts[last:]], [*new_ends, *ends[last:]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (self.starts[start], self.ends[end - 1])


def _latin(text: str) -> str:
    """Each character by the Latin letter, digit or sign it looks like; the length stays."""
    text = text.translate(LOOKALIKES)
    wide = {c: n for c in set(text) if c > "\x7f" and len(n := unicodedata.normalize("NFKC", c)) == 1 and n < "\x80"}
    return text.translate(str.maketrans(wide))


def _spelled_digits(match: re.Match) -> list[tuple[int, int, str]]:
    """A run of spelled digits as digits, without what stands between them."""
    base, out, last = match.start(), [], None
    for word in re.finditer(rf"{_names}|[0-9]", match[0], re.I):
        if last is not None and word.start() > last:
            out.append((base + last, base + word.start(), ""))
        if word[0].lower() in DIGIT_WORDS:
            out.append((base + word.start(), base + word.end(), DIGIT_WORDS[word[0].lower()]))
        last = word.end()
    return out


def _host_end(host: str) -> int:
    """Where the longest part of a host ends that has a top-level domain; 0 if there is none."""
    dots = [m.span() for m in _host_dot.finditer(host)]
    labels = list(zip([0, *(b for _, b in dots)], [*(a for a, _ in dots), len(host)]))
    if host[slice(*labels[0])].lower() in _articles:
        return 0
    return next((b for a, b in reversed(labels[1:]) if host[a:b].lower() in TOP_LEVEL_DOMAINS), 0)


def _address_signs(text: str) -> Callable[[re.Match], list[tuple[int, int, str]]]:
    """A function that lists the at and dot signs of an address in ``text``; without brackets, it must end as addresses do."""
    local_dots = {m.end(): m.start() for m in _local_dot.finditer(text)}
    done = 0

    def write(match: re.Match) -> list[tuple[int, int, str]]:
        nonlocal done
        start, before = match.start(), []
        while True:
            while start > done and text[start - 1] in _local:
                start -= 1
            if local_dots.get(start, 0) <= done:
                break
            before.insert(0, (local_dots[start], start, "."))
            start = local_dots[start]
        begin, end = match.span("host")
        if not _bracket.search(text, before[0][0] if before else match.start(), end):
            end = begin + _host_end(match["host"])
        dots = [(begin + m.start(), begin + m.end(), ".") for m in _dot.finditer(match["host"]) if begin + m.end() <= end]
        written_out = match["at"].strip().lower() == "at" or match["at"] == "@"
        if end == begin or written_out and not before and not dots:
            return []
        done = end
        return [*before, (*match.span("at"), "@"), *dots]

    return write


def disguised_identifiers(text: str) -> list[Span]:
    """What is found only after disguises are undone, by its place in ``text``."""
    plain = text if text.isascii() else _latin(text)
    signs, digits = _disguised_sign.search(plain), _spelled_pair.search(plain.lower())
    if plain == text and not signs and not digits:
        return []
    aligned = Aligned(plain)
    if digits:
        aligned.rewrite(_spelled, _spelled_digits)
    if signs:
        aligned.rewrite(_address, _address_signs(aligned.text))
        aligned.rewrite(re.compile(r"(?<=[0-9])(?:\s*[\[(]\s*(?:dot|\.)\s*[\])]\s*|\s+dot\s+)(?=[0-9])", re.I), lambda m: [(*m.span(), ".")])
    return [(kind, *aligned.source(a, b)) for kind, a, b in plain_identifiers(aligned.text)]


def find_identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and these together with disguised ones that do not lie within a plain one of their kind.

    A plain identifier may be a fragment of a disguised one; then both are listed.
    """
    text = text or ""
    base = plain_identifiers(text)
    known = set(base)
    extra = [s for s in disguised_identifiers(text) if s not in known and not any(s[0] == kind and start <= s[1] and s[2] <= end for kind, start, end in base)]
    return base, sorted(base + extra, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data_of(text: Column) -> Column:
    """A struct with the number of identifiers of each kind, all their spans as ``kind:start:end``, and the digest of the plain ones.

    Spans count code points, the end is exclusive. Null texts count as empty.
    """

    @F.pandas_udf(RESULT)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_identifiers(text)
            counts = [sum(s[0] == kind for s in spans) for kind in KINDS]
            rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return find(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds email and IP addresses, payment card and phone numbers."""
    return read_documents(spark, folder).select("doc_id", personal_data_of(F.col("text")).alias("found")).select("doc_id", "found.*")
