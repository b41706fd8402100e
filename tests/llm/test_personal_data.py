import re
import time

from quarry.llm import personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
# Made-up addresses and numbers.
TEXTS = ["a@b.c_d@e.f @x.y a@@b.c a@b a@b.c.@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112 1 2",
         "+1 (555) 555-0100, +12 +1+2025550123 ++44 20 7946 0958 x", "9" * 5000 + ".1.1.1", "a" * 30_000 + "@", "x@y.z 10.0.0.1 +49 30 123456789"]


def plain(text):
    def luhn(digits):
        odd = [int(d) for d in digits[::-1]]
        return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(odd)) % 10 == 0

    checks = [lambda m: True, lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m.split(".")),
              lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d), lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if checks[k](m[0]))


def test_plain_finds_match_the_patterns(spark, data_root):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    for text in [t for t in TEXTS if len(t) < 10_000] + texts:
        assert personal_data.plain_spans(text) == plain(text)
        if text in texts:
            assert personal_data.find_spans(text)[1] == []
    assert [personal_data.plain_spans(t) for t in TEXTS if len(t) >= 10_000] == [[]]


def test_disguised_finds_point_at_the_source():
    for before, disguised, after, kind in [
        ("write to ", "jo.doe [at] mail [dot] example [dot] com", " now", 0), ("Ask ", "jo at example dot org", ", please", 0),
        ("é: ", "jо@exаmple.com", " ok", 0), ("call +1 ", "", "", None), ("no ", "４１１１１１１１１１１１１１１１", ".", 2),
        ("card ", "four one one one one one one one one one one one one one one one", "!", 2), ("look at the dot there", "", "", None)]:
        found = personal_data.find_spans(before + disguised + after)
        assert found == ([], [(len(before), kind, len(before + disguised))] if disguised else [])


def test_disguised_finds_may_hold_a_shorter_plain_one():
    for address in ["jоhn@example.com", "jo dot doe@example.com", "jo@mail.exаmple.com"]:  # made up; two have a Cyrillic letter
        plain, more = personal_data.find_spans(f"to {address}, now")
        assert len(plain) == 1 and more == [(3, 0, 3 + len(address))]
        assert personal_data.redacted(f"to {address}, now") == "to [email], now"


def test_numbers_may_be_spelled_in_part():
    for number, kind in [("4111 1111 1111 one one one one", 2), ("+1 202 five five five 0100", 3), ("+one 202 555 01 zero zero", 3),
                         ("one nine two dot one six eight dot one dot one", 1), ("10.0.zero.1", 1)]:  # made up
        assert personal_data.find_spans(f"is {number}.") == ([], [(3, kind, 3 + len(number))])
    for text in ["one of two, or three. Four dot five", "two five six dot one dot one dot one", "4111 1111 1111 one one one two"]:
        assert personal_data.find_spans(text) == ([], [])
    assert personal_data.redacted("the first one two@example.com") == "the first one [email]"


def test_spelled_addresses_may_end_in_any_country_code():
    for ending in ["ch", "it", "nl", "ca", "jp", "co", "co dot uk", "biz", "dev"]:
        assert personal_data.redacted(f"ask anna at firma dot {ending}, please") == "ask [email], please"
    assert personal_data.redacted("look at line dot nothing") == "look at line dot nothing"


def test_redaction_and_odd_rows(spark):
    rows = [(1, "mail a@b.cd, or jo (at) x (dot) org", 0), (2, None, 0), (3, "", 0), (4, "clean\n text ", 0)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    cleaned = personal_data.redact(documents)
    assert cleaned.columns == documents.columns and cleaned.count() == 8
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: "mail [email], or [email]", 2: None, 3: "", 4: "clean\n text "}
    found = {r.doc_id: r.personal_data for r in personal_data.with_personal_data(documents).collect()}
    assert (found[1].n_email, found[1].spans) == (1, "email:5:11,email:16:35") and found[2].spans == ""
    assert personal_data.with_personal_data(documents.limit(0)).count() == 0


def test_prose_keeps_its_words():
    # Made up: words that are also country codes or digits.
    for text in ("We met at home dot in the evening", "look at this dot it is small", "the talk at the dot com boom"):
        assert personal_data.redacted(text) == text
    assert personal_data.redacted("Call +1 202 555 0100 one of our agents") == "Call [phone] one of our agents"
    assert personal_data.redacted("ask anna at firma dot it, please") == "ask [email], please"
    assert personal_data.redacted("jo at b dot c dot d dot e dot f dot g dot h dot com") == "[email]"


def test_long_runs_are_read_once():
    for text in ("dot" + " " * 1_000_000, "привет" + " " * 1_000_000 + "x", "a at " + "b dot at " * 50_000, "[ " * 200_000):
        begun = time.process_time()
        assert personal_data.find_spans(text) == ([], [])
        assert time.process_time() - begun < 5  # rereading the run from each blank would take hours
