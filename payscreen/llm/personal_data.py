"""Personal data in texts, plain or disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their
patterns.  A second look finds disguised ones: small transducers rewrite look-alike
letters, spelled digits and "at"/"dot" to what they stand for and remember where
each piece came from.  What the patterns find in the rewritten text is then mapped
back to the characters of the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from payscreen.session import ship_package

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
# Runs of under 12 digits can never pass, so they are not matched at all.
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of undisguised personal data, end exclusive, in order.

    For each kind matches are the leftmost ones that do not overlap; a match
    that fails its check is dropped, and its characters are not tried again.
    """
    spans = [(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    for m in _ADDRESS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) < 4 and int(part) < 256 for part in parts):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) < 20 and _passes_luhn(digits):
            spans.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdecimal() for c in m[0]) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


#: Letters of other scripts that look like a Latin letter.
LOOKALIKES = {
    # Cyrillic
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "І": "I",
    # Greek
    "ο": "o", "α": "a", "ν": "v", "ρ": "p", "ι": "i", "κ": "k", "Ο": "O", "Α": "A", "Ε": "E", "Ι": "I", "Τ": "T", "Ρ": "P",
}
#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = [
    "zero oh null cero zéro", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve",
]
_SPELLED = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words.split()}

_WORD = "|".join(sorted(_SPELLED, key=len, reverse=True))
_AT, _DOT = r"(?:at|arroba|arobase)", r"(?:dot|punkt|point|punto)"
# White space is only tried from where it begins, so long runs of it take no longer than other text.
_OPENED, _CLOSED = r"(?:(?<!\s)\s++)?[(\[{<]\s*+", r"\s*+[)\]}>]\s*+"
#: What follows an "at" that is only a word: a domain with a disguised dot.
_HOST = rf"[A-Za-z0-9-]{{1,63}}(?:{_OPENED}(?:{_DOT}|\.){_CLOSED}|\s+{_DOT}\s+)[A-Za-z]"
#: A domain as usual, or with a dot disguised further on.  "At" may then be a word of a sentence.
_PLAIN_HOST = r"[A-Za-z0-9-]{1,63}\.[A-Za-z0-9-]*[A-Za-z]{2}"
#: What announces an address, and words after it that are no name: "contact us at example.com".
_CUE = re.compile(
    r"\b(?:e-?mail|mail|contact|contacto|kontakt|correo|courriel)(?:[\s:=-]+(?:address|adresse|to|an|is|ist|est|es))?[\s:=-]+$",
    re.IGNORECASE,
)
_NO_NAMES = frozenset("us me him her them you it address adresse page form details team to is".split())


def _ends_in_name(text: str) -> bool:
    """Whether the last word is the name in an address rather than a word of a sentence.

    A name has a letter and also a digit, dot or underscore, or it follows a cue.
    Figures alone are mostly years, times and prices.
    """
    rest = text.rstrip("".join(_LOCAL))
    name = text[len(rest) :].lstrip(".")
    if re.search("[A-Za-z]", name) and re.search("[0-9._]", name):
        return True
    return name.lower() not in _NO_NAMES and bool(_CUE.search(rest))


@lru_cache(maxsize=1)
def _transducers() -> tuple[re.Pattern, dict[str, str]]:
    """A pattern with one named group for each rewriting rule, and what single characters stand for."""
    letters = dict(LOOKALIKES)
    for code in range(0x80, 0x20000):
        char = chr(code)
        if unicodedata.category(char) == "Cf":
            letters[char] = ""  # invisible
        elif unicodedata.category(char) == "Nd":
            letters[char] = str(unicodedata.digit(char))
        elif (same := unicodedata.normalize("NFKC", char)) != char and len(same) == 1 and "!" <= same <= "~" and code > 0x2000:
            letters[char] = same  # full-width, mathematical and circled forms
    digit, gap = rf"(?:{_WORD}|[0-9])", r"[ -]{1,2}"
    rules = {
        "letter": "[" + "".join(map(re.escape, letters)) + "]",
        "at": rf"{_OPENED}(?:{_AT}|ät){_CLOSED}|(?<=[A-Za-z0-9])\s+{_AT}\s+(?={_HOST})"
        r"|(?<=[A-Za-z0-9])(?:\s+@\s*|@\s+)(?=[A-Za-z0-9])",
        "said": rf"(?<=[A-Za-z0-9_])\s+{_AT}\s+(?={_PLAIN_HOST})",
        "dot": rf"{_OPENED}(?:{_DOT}|\.){_CLOSED}|(?<=[A-Za-z0-9])\s+{_DOT}\s+(?=[A-Za-z0-9])",
        "plus": rf"\bplus\s+(?={digit}\b)",
        "digits": rf"\b(?:{_WORD})\b(?:{gap}{digit}\b)*|(?<=[0-9]){gap}(?:{_WORD})\b(?:{gap}{digit}\b)*",
    }
    return re.compile("|".join(f"(?P<{name}>{rule})" for name, rule in rules.items()), re.IGNORECASE), letters


_WORDS = re.compile(r"[^\W_]+")
_DIGITS = frozenset("0123456789")
#: Words that stand for a digit or a sign in a number.
_NUMBER_WORDS = frozenset({*_SPELLED, "dot", "punkt", "point", "punto", "plus"})
_BRACKETED = re.compile(rf"[(\[{{<]\s*(?:{_AT}|ät|{_DOT}|\.)\s*[)\]}}>]")
_SAID_AT = re.compile(rf"\s{_AT}\s+(?:{_HOST}|{_PLAIN_HOST})", re.IGNORECASE)
#: A sign with what may be its domain, up to the first word after a break.
_AFTER_AT = re.compile(r"@[\w.-]*+[\s-]*+\w*+")
_REWRITTEN_WORD = re.compile(rf"\b(?:{_WORD}|{_DOT})\b", re.IGNORECASE)


def _broken_at(text: str) -> bool:
    """Whether a sign has white space beside it, or a word to rewrite in the domain after it."""
    return bool(re.search(r"\s@|@\s", text)) or any(_REWRITTEN_WORD.search(m[0]) for m in _AFTER_AT.finditer(text))


@lru_cache(maxsize=1)
def _letters() -> frozenset[str]:
    # The last three are no look-alikes, but equal i and s when case is ignored.
    return frozenset(_transducers()[1]) | {"İ", "ı", "ſ"}


def may_hide(text: str) -> bool:
    """Whether the transducers could turn anything in ``text`` into personal data: a quick test before the full pass.

    It may be true in vain, but is never false for a text in which the full pass finds something.
    """
    if not text.isascii() and not _letters().isdisjoint(text):
        return True
    low = text.lower()
    if _BRACKETED.search(low) or _SAID_AT.search(low) or "@" in low and _broken_at(low):
        return True
    # A rewritten number has a word for a digit or sign next to another such word or to written digits.
    words = _WORDS.findall(low)
    parts = bytes([2 if word in _NUMBER_WORDS else word[0] in _DIGITS or word[-1] in _DIGITS for word in words])
    return any(2 in run for run in re.findall(rb"[\x01\x02]{2,}", parts))


class Rewritten:
    """A text after the transducers, with the way back to the characters it came from."""

    def __init__(self, text: str):
        pattern, letters = _transducers()
        pieces: list[str] = []
        #: Where each piece begins here, where in the source it begins and ends, and whether it was copied.
        self.begins, self.sources = [], []
        size = copied_to = 0

        def add(piece: str, start: int, end: int, copied: bool) -> None:
            nonlocal size
            if piece:
                pieces.append(piece)
                self.begins.append(size)
                self.sources.append((start, end, copied))
                size += len(piece)

        for match in pattern.finditer(text):
            rule, found = match.lastgroup, match[0]
            if rule == "said" and found.strip().lower() == "at":
                # The end of what is rewritten so far, long enough for a cue and a name.
                before = "".join(piece[-120:] for piece in pieces[-120:]) + text[max(copied_to, match.start() - 120) : match.start()]
                if not _ends_in_name(before[-120:]):
                    continue
            if rule == "digits":
                new = "".join(_SPELLED.get(w, w) for w in re.findall(r"\w+", found.lower()))
            else:
                new = {"at": "@", "said": "@", "dot": ".", "plus": "+"}.get(rule) or letters.get(found, found)
            add(text[copied_to : match.start()], copied_to, match.start(), True)
            add(new, *match.span(), False)
            copied_to = match.end()
        add(text[copied_to:], copied_to, len(text), True)
        self.text = "".join(pieces)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The characters of the source that the span ``start`` to ``end`` came from."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        a, _, copied = self.sources[first]
        begin = a + start - self.begins[first] if copied else a
        a, b, copied = self.sources[last]
        return begin, a + end - self.begins[last] if copied else b


def all_spans(text: str | None) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, disguised) of personal data in a text; NULL counts as empty.

    All plain spans stay as they are.  Disguised ones are added where they overlap no
    plain one, and so is an e-mail address that goes on in disguise after a plain one ends.
    """
    text = text or ""
    plain = plain_spans(text)
    spans = [(*span, False) for span in plain]
    if may_hide(text):
        reached = list(accumulate((end for _, end, _ in plain), max))
        rewritten = Rewritten(text)
        for start, end, kind in plain_spans(rewritten.text):
            a, b = rewritten.source(start, end)
            near, same = bisect_left(plain, (b,)), []
            while near and reached[near - 1] > a:
                near -= 1
                if plain[near][1] > a:
                    same.append(plain[near])
            if not same or kind == "email" and (a, b, kind) not in same and all(a <= x and y <= b for x, y, _ in same):
                spans.append((a, b, kind, True))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def personal_data(spark: SparkSession):
    """A function of a text column: array of (start, end, kind, disguised), in characters, end exclusive."""
    ship_package(spark)

    @F.pandas_udf("array<struct<start:int,end:int,kind:string,disguised:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("start", "end", "kind", "disguised"), s)) for s in all_spans(text)])

    return spans
