"""Find personal data in texts, also where it is disguised.

Identifiers are searched in the text as it stands and then in a normalised
copy. The copy comes from three transducers: look-alike characters become the
ASCII ones they imitate, spelled digits become digits, and "at" and "dot"
disguises become ``@`` and ``.``. Each transducer records which source
characters every piece of its output stands for, so a match in the copy maps
back to exact positions in the source text. Matches that touch one already
found in the source text are dropped.

Spans are (kind, start, end) in characters of the source text, end exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm.batches import derive

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like ASCII ones, beside the compatibility forms that Unicode itself folds.
HOMOGLYPHS = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
    "ο": "o", "ν": "v", "ı": "i", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "․": ".", "。": ".",
}

# Digits as words, in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}

# Characters that take no room: soft hyphen, zero-width space and joiners, word joiner, byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_FOLDED = re.compile("[" + INVISIBLE + "".join(map(re.escape, HOMOGLYPHS)) + "！-～⁰-⁹₀-₉\U0001d400-\U0001d7ff①-⑨]")
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
# What a digit begins with: looking at it first saves trying all words at every word of a text.
_FIRST = "".join(sorted({w[0] for w in DIGIT_WORDS})) + "0-9"
# Five digits in a row at least, so that single number words in prose stay words; plus may be spelled, too.
_SPELLED = re.compile(rf"\b(?=[p{_FIRST}])(?:plus[ ,-]{{1,2}})?(?:(?:{_DIGIT}|[0-9])[ ,-]{{1,2}}){{4,}}(?:{_DIGIT}|[0-9])\b", re.I)
_SPELLED_ONE = re.compile(rf"\b(?:{_DIGIT})\b|\bplus\b|[0-9]+", re.I)
# Numbers of which only a part is spelled, or that have brackets: they count if all digits make a phone or card number.
_ITEM = rf"(?:(?:{_DIGIT})\b|[0-9]++)"
_PARTLY_SPELLED = re.compile(rf"(?:(?P<plus>\+|\bplus[ ,-]{{1,2}})\(?|\b(?=[{_FIRST}])){_ITEM}(?:[ ,()-]{{1,3}}{_ITEM}){{3,}}", re.I)
_AT = r"(?:\s{0,3}[\[({<]\s{0,2}(?:at|@|arroba)\s{0,2}[\])}>]\s{0,3}|\s{1,3}(?:at|arroba)\s{1,3}|\s{0,3}@\s{0,3})"
_DOT = r"(?:\s{0,3}[\[({<]\s{0,2}(?:dot|\.|punkt|point|punto)\s{0,2}[\])}>]\s{0,3}|\s{1,3}(?:dot|punkt|point|punto)\s{1,3})"
_NAME = r"[A-Za-z0-9_%+-]{1,64}"
# A disguised address needs a disguised dot or a bracketed "at": "look at example.com" is no address.
_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9_%+-]){_NAME}(?:(?:\.|{_DOT}){_NAME}){{0,4}}(?P<at>{_AT})[A-Za-z0-9-]{{1,63}}(?:(?:\.|{_DOT})[A-Za-z0-9-]{{2,63}}){{1,5}}", re.I
)
_ADDRESS_HINT = re.compile(r"[\[({<]\s{0,2}(?:at|@|arroba)\s{0,2}[\])}>]|[\s\])}>](?:dot|punkt|point|punto)[\s\[({<]|[\[({<]\s{0,2}(?:dot|\.|punkt|point|punto)\s{0,2}[\])}>]", re.I)
_DOTS = re.compile(_DOT, re.I)
# One more part of a name, right before the place where the search ends.
_NAME_BEFORE = re.compile(rf"(?<![A-Za-z0-9_%+-]){_NAME}(?:\.|{_DOT})\Z", re.I)
_PART_LENGTH = 100
_DIGIT_DOTS = re.compile(rf"(?<=[0-9]){_DOT}(?=[0-9])", re.I)


def _quad(part: str, dot: str) -> re.Pattern:
    return re.compile(rf"(?<![A-Za-z0-9_]){part}(?:{dot}{part}){{3}}(?![A-Za-z0-9_])", re.I)


def _digit_run(digit: str) -> str:
    return rf"(?:(?:{digit})\b(?:[ ,-]{{1,2}}(?:{digit})\b){{0,2}}|[0-9]+)"


# IP addresses in disguise, the surest form first: whole numbers; numbers or digit words; digits apart, which need
# disguised dots, as "1.2 3.4 5.6 7" is a row of numbers.
_QUADS = (_quad("[0-9]+", rf"(?:\.|{_DOT})"), _quad(_digit_run(_DIGIT), rf"(?:\.|{_DOT})"), _quad(_digit_run(f"{_DIGIT}|[0-9]"), _DOT))
_QUAD_HINT = re.compile(rf"(?:\.(?:\s{{0,2}}[\])}}>]\s{{0,3}})?|(?:dot|punkt|point|punto)[\s\])}}>]{{1,6}})(?:(?:{_DIGIT})\b|[0-9])", re.I)


class Mapped:
    """A rewritten text that knows, piece by piece, the source characters it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.pieces = [(0, 0, len(text), len(text))]  # start and source start, length and source length

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span of text[start:end]; a rewritten piece counts whole."""

        def at(position: int, last: bool) -> int:
            begin, origin, length, source_length = self.pieces[bisect_right(self.pieces, (position, 1 << 62)) - 1]
            offset = position - begin
            return origin + (offset + last if length == source_length else source_length if last else 0)

        return at(start, False), at(end - 1, True)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> Mapped:
        """Replace text[start:end] for each (start, end, new) in ``edits``, in order and apart."""
        out, result, begin, done = [], [], 0, 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            if done < start:
                for piece in self._between(done, start):
                    result.append((begin, *piece))
                    begin += piece[1]
                out.append(self.text[done:start])
            if new:
                first, last = self.source(start, end)
                result.append((begin, first, len(new), last - first))
                out.append(new)
                begin += len(new)
            done = end
        rewritten = Mapped("".join(out))
        rewritten.pieces = result or rewritten.pieces
        return rewritten

    def _between(self, start: int, end: int) -> list[tuple[int, int, int]]:
        """(source start, length, source length) of the pieces that make up text[start:end]."""
        found = []
        for i in range(bisect_right(self.pieces, (start, 1 << 62)) - 1, len(self.pieces)):
            begin, origin, length, source_length = self.pieces[i]
            if begin >= end:
                break
            low, high = max(start, begin), min(end, begin + length)
            if length == source_length:
                found.append((origin + low - begin, high - low, high - low))
            elif low < high:
                found.append((origin, high - low, source_length))
        return found


def _fold_homoglyphs(m: Mapped) -> Mapped:
    if m.text.isascii():
        return m
    fold = lambda c: "" if c in INVISIBLE else HOMOGLYPHS.get(c) or unicodedata.normalize("NFKC", c)
    return m.rewrite([(x.start(), x.end(), new) for x in _FOLDED.finditer(m.text) if (new := fold(x[0])) != x[0]])


def _apart(pattern: re.Pattern, text: str, taken: list[tuple[int, int, str]]) -> list[re.Match]:
    """Matches of ``pattern`` in what the sorted edits ``taken`` leave of ``text``."""
    begins, ends = [0, *(e for _, e, _ in taken)], [*(s for s, _, _ in taken), len(text)]
    return [x for begin, end in zip(begins, ends) for x in pattern.finditer(text, begin, end)]


def _quads(text: str) -> list[tuple[int, int, str]]:
    """Edits that write disguised IP addresses in digits and dots."""
    edits: list[tuple[int, int, str]] = []
    if not _QUAD_HINT.search(text):
        return edits
    for pattern in _QUADS:
        found = []
        for quad in _apart(pattern, text, edits):
            parts = ("".join(DIGIT_WORDS.get(d.lower(), d) for d in _SPELLED_ONE.findall(part)) for part in _DOTS.sub(".", quad[0]).split("."))
            found.append((*quad.span(), ".".join(parts)))
        edits = sorted(edits + found)
    return edits


def _partly_spelled(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Edits that write phone and card numbers in digits where some of these are words."""
    edits = []
    for run in _apart(_PARTLY_SPELLED, text, taken):
        parts = _SPELLED_ONE.findall(run[0])
        digits = "".join(DIGIT_WORDS.get(p.lower(), p) for p in parts if p.lower() != "plus")
        spelled = any(p.lower() in DIGIT_WORDS for p in parts)
        if spelled and (10 <= len(digits) <= 15 if run["plus"] else 14 <= len(digits) <= 19 and _luhn(digits)):
            edits.append((*run.span(), "+" * bool(run["plus"]) + digits))
    return edits


def _spelled_digits(m: Mapped) -> Mapped:
    whole = _quads(m.text)
    whole = sorted(whole + _partly_spelled(m.text, whole))
    edits = [q for q in whole if m.text[q[0] : q[1]] != q[2]]
    for run in _apart(_SPELLED, m.text, whole):
        parts = [*_SPELLED_ONE.finditer(m.text, run.start(), run.end())]
        if all(p[0].isdigit() for p in parts):
            continue
        for i, p in enumerate(parts):
            after = parts[i + 1].start() if i + 1 < len(parts) else p.end()
            edits.append((p.start(), after, "+" if p[0].lower() == "plus" else DIGIT_WORDS.get(p[0].lower(), p[0])))
    return m.rewrite(sorted(edits)) if edits else m


def _at_and_dot(m: Mapped) -> Mapped:
    if not _ADDRESS_HINT.search(m.text):
        return m
    if between := [(d.start(), d.end(), ".") for d in _DIGIT_DOTS.finditer(m.text)]:
        m = m.rewrite(between)
    edits, done = [], 0
    for a in _ADDRESS.finditer(m.text):
        start = a.start()
        while more := _NAME_BEFORE.search(m.text[max(done, start - _PART_LENGTH) : start]):
            start -= len(more[0])
        done = a.end()
        dots = [(d.start(), d.end(), ".") for d in _DOTS.finditer(m.text, start, a.end())]
        if dots or a["at"].strip()[0] in "[({<":
            edits += sorted([*dots, (*a.span("at"), "@")])
    return m.rewrite(edits) if edits else m


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that stand undisguised in ``text``; those of one kind don't overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Identifiers of ``text`` as it stands, and those that only its normalised copy shows."""
    text = text or ""
    plain = identifiers(text)
    copy = _at_and_dot(_spelled_digits(_fold_homoglyphs(Mapped(text))))
    if copy.text == text:
        return plain, []
    disguised, taken = [], sorted((s, e) for _, s, e in plain)
    for kind, start, end in identifiers(copy.text):
        start, end = copy.source(start, end)
        i = bisect_right(taken, (end, -1))  # those that begin before the end
        if not any(e > start for _, e in taken[max(0, i - len(KINDS)) : i]):
            disguised.append((kind, start, end))
    return plain, disguised


_SPANS = "array<struct<kind:string, start:int, end:int>>"


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``plain_spans`` and ``disguised_spans``, sorted; both empty for a null text."""
    return derive(docs, text, f"plain_spans {_SPANS}, disguised_spans {_SPANS}", lambda: find_spans)


def all_spans() -> Column:
    """Plain and disguised spans together, by start and then in the order of KINDS."""
    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    keyed = F.transform(F.concat("plain_spans", "disguised_spans"), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def mask_text(text: str | None) -> str | None:
    """``text`` with every identifier replaced by its kind in square brackets; overlapping ones by the first's."""
    if not text:
        return text
    plain, disguised = find_spans(text)
    out, done = [], 0
    for kind, start, end in sorted(plain + disguised, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def masked(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; null stays null."""
    return derive(docs, text, f"`{text}` string", lambda: lambda t: (mask_text(t),)).select(*docs.columns)
