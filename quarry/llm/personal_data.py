"""Personal data in texts, also where it is disguised, with spans in the source's own characters.

Plain identifiers are found in the text as it stands. A rewriting pass then turns lookalike characters into ASCII,
spelled digits into digits and "at" and "dot" disguises into their signs, keeping where each piece came from. The same
detectors run over the rewritten text and their finds are mapped back.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like a Latin one.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХУІЈЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhABEKMHOPCTXYIJSaopvABEZHIKMNOPTYX", strict=True))
_DIGITS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT_WORD = re.compile("|".join(_DIGITS), re.I)
# One spelled digit or more, not within a word. In front of an @ they belong to a name and stay as they are.
_SPELLED = (rf"(?<![^\W\d_])(?:{'|'.join(_DIGITS)})(?:[ ,-]{{1,2}}(?:{'|'.join(_DIGITS)}))*"
            r"(?![^\W\d_]|[\w.%+-]{0,64}@)")
# Endings by which "name at host dot com" is told from ordinary words: common generic ones and all country codes.
_ENDINGS = """
    com org net edu gov mil int info biz name pro mobi app dev xyz online site website shop store tech cloud blog club live
    email top icu agency company digital media news solutions space world life today group systems network page link work
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz ca cc cd cf
    cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg
    gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp
    kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne
    nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk
    sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn
    vu wf ws ye yt za zm zw
""".split()
# Those that are English words as well count only where no further word follows.
_WORDS = frozenset("""
    name pro app online site website shop store tech cloud blog club live email top agency company digital media news
    solutions space world life today group systems network page link work ad am as at be by do id in is it ma me my no pm so
    to tv us
""".split())
_ENDING = (rf"(?:(?:{'|'.join(e for e in _ENDINGS if e not in _WORDS)})\b|"
           rf"(?:{'|'.join(e for e in _ENDINGS if e in _WORDS)})\b(?!\s+\w))")
# Words that come before a thing and so are no host: "look at the dot com boom".
_NO_HOST = r"(?!(?:the|an?|this|that|these|those|each|every|any|some|my|your|his|her|its|our|their)\b(?!-))"
# A match may start at the first blank of a run or right at the sign, so a long run is read once and not from each blank.
_BLANKS = r"(?:(?<!\s)\s++)?"
_AT = (rf"{_BLANKS}[\[({{<]\s*+at\s*+[\])}}>]\s*+|"
       rf"(?<!\s)\s++at\s++{_NO_HOST}(?=[a-z0-9-]++(?:\s++dot\s++[a-z0-9-]++){{0,125}}?\s++dot\s++{_ENDING})")
_DOT = rf"{_BLANKS}[\[({{<]\s*+dot\s*+[\])}}>]\s*+|(?<=[a-z0-9])\s++dot\s++(?=[a-z0-9])"
_DISGUISE = re.compile(rf"(?P<spelled>{_SPELLED})|(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<alike>[^\x00-\xff])", re.I)

Span = tuple[int, int, int]


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_ip(match: str) -> bool:
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in match.split("."))


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of the identifiers written out in the text, sorted; finds of one kind never overlap."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def _may_be_disguised(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return True
    low = text.lower()
    return "dot" in low or any(f"{mark}at" in low.replace(" ", "") for mark in "[({<" if mark in low) or (
        re.search(_SPELLED, low) is not None)


def undisguised(text: str) -> tuple[str, list[int], list[tuple[int, int]]]:
    """The rewritten text, where each of its pieces starts, and the source span of each piece.

    A piece is a stretch that was copied, character by character, or one disguise and what it stands for.
    """
    out, starts, sources, length, done = [], [], [], 0, 0

    def add(piece: str, a: int, b: int) -> None:
        nonlocal length
        if piece:
            out.append(piece)
            starts.append(length)
            sources.append((a, b))
            length += len(piece)

    for m in _DISGUISE.finditer(text):
        kind = m.lastgroup
        if kind == "alike":
            plain = _LOOKALIKES.get(m[0]) or unicodedata.normalize("NFKC", m[0])
            if not (plain.isascii() and len(plain) == 1):
                continue
            add(text[done : m.start()], done, m.start())
            add(plain, *m.span())
        elif kind == "spelled":
            add(text[done : m.start()], done, m.start())
            for word in _DIGIT_WORD.finditer(text, *m.span()):
                add(str(_DIGITS.index(word[0].lower())), *word.span())
        else:
            add(text[done : m.start()], done, m.start())
            add("@" if kind == "at" else ".", *m.span())
        done = m.end()
    add(text[done:], done, len(text))
    return "".join(out), starts, sources


def _source_span(start: int, end: int, starts: list[int], sources: list[tuple[int, int]], sizes: list[int]):
    def place(at: int, last: bool) -> int:
        k = bisect_right(starts, at) - 1
        a, b = sources[k]
        copied = b - a == sizes[k]
        return (a + at - starts[k] + last) if copied else (b if last else a)

    return place(start, False), place(end - 1, True)


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain finds, and the disguised ones that none of them covers wholly; both as sorted (start, kind, end)."""
    if not text:
        return [], []
    plain = plain_spans(text)
    if not _may_be_disguised(text):
        return plain, []
    rewritten, starts, sources = undisguised(text)
    if rewritten == text:
        return plain, []
    sizes = [b - a for a, b in zip(starts, [*starts[1:], len(rewritten)], strict=True)]
    begins, reach = [a for a, _, _ in plain], list(accumulate((b for _, _, b in plain), max))
    ends = {(a, kind): b for a, kind, b in plain}
    more = []
    for start, kind, end in plain_spans(rewritten):
        a, b = _source_span(start, end, starts, sources, sizes)
        # "+1 202 555 0100 one of": a single digit word after a complete number is a word.
        if (a, kind) in ends and _DIGIT_WORD.fullmatch(text[ends[a, kind] : b].strip(" ,-")):
            continue
        before = bisect_right(begins, a)
        if not before or reach[before - 1] < b:
            more.append((a, kind, b))
    return plain, sorted(more)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def with_personal_data(documents: DataFrame, *, text: str = "text", output: str = "personal_data") -> DataFrame:
    """Adds a struct: counts per kind and a checksum of the plain finds, and all spans as kind:start:end.

    Starts and ends are code points of the source text, ends exclusive. Missing and empty texts hold nothing. Repeated
    rows are searched alike, and an existing column named ``output`` is replaced.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            plain, more = find_spans(value)
            kinds = [kind for _, kind, _ in plain]
            digest = hashlib.sha256(_written(plain).encode()).hexdigest()
            rows.append((*map(kinds.count, range(4)), digest, _written(sorted(plain + more))))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return documents.withColumn(output, found(F.col(text)))


def redacted(text: str | None) -> str | None:
    """The text with each find replaced by its kind in brackets; finds that overlap become one."""
    plain, more = find_spans(text)
    if not plain and not more:
        return text
    out, done = [], 0
    for start, kind, end in sorted(plain + more):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents with personal data in their texts replaced; all other columns as they came."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return documents.withColumn(text, cleaned(F.col(text)))


def run_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return with_personal_data(documents).select("doc_id", "personal_data.*")
