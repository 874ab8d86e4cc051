"""All addresses and numbers in these tests are synthetic."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import plans
from cellmeter.llm.pii import PII_TYPES, find_pii, find_spans, redact_pii
from tests.llm.support import make_documents, check_and_drop_extra_columns
from tests.support import assert_rows_equal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (_é😀a",
    "b.c",
    "0",
    "1.2",
    "256",
    "0000",
    "4111 1111 1111 1111",
    " dot ",
    "one",
]


def find_reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])[::-1]
            luhn_sum = sum(
                map(
                    int,
                    "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(digits)),
                )
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_plain_spans_match_reference_patterns(text):
    expected = sorted(
        find_reference_spans(text), key=lambda span: (span[1], PII_TYPES.index(span[0]))
    )
    assert [span[:3] for span in find_spans(text) if not span.disguised] == expected


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ana [at] example [dot] org"),
        ("email", "ana(AT)example(DOT)org"),
        ("email", "ana dot lee at mail dot example dot org"),
        ("email", "ana @ example.org"),
        ("email", "ａｎａ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "аnа@еxample.оrg"),
        ("email", "ﬁona\u200b@exam\xadple.orﬀ"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot ONE seven"),
        ("card", "four one one one 1111-1111 one-one-one-one"),
        ("card", "٤١١١ ١١١١ 𝟏𝟏𝟏𝟏 １１１１"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "＋1 202‑555‑0143"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "😀 ﬃ\u200b two, x [dot] y: "
    spans = find_spans(f"{prefix}{disguise}\u200b, and so on")
    assert spans == [(kind, len(prefix), len(prefix + disguise), True)]


def test_plain_span_is_reported_alongside_enclosing_obfuscated_span():
    assert find_spans("a [dot] b@x.org") == [
        ("email", 0, 15, True),
        ("email", 8, 15, False),
    ]
    assert find_spans("one b@x.org") == [("email", 4, 11, False)]


def test_ordinary_text_has_no_false_positives():
    assert not find_spans(
        "Meet at noon. Look at example.org, at nine on the dot or one plus two."
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "@", "1.", "a@", "+1", "one ", " at ", "a@b.c ", "ﬁ"]
)
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_redaction_changes_only_pii(spark):
    rows = [
        (1, "To a [dot] b@x.org, 192.0.2.1.", "s"),
        (None, None, None),
        (2, "", "s"),
        (2, "", "s"),
    ]
    expected = [(1, "To [EMAIL], [IP].", "s"), *rows[1:]]
    assert_rows_equal(
        check_and_drop_extra_columns(redact_pii(make_documents(spark, rows))), expected
    )
    assert find_pii(make_documents(spark, [])).collect() == []


def test_report_counts_plain_spans_and_lists_all_spans(spark, tmp_path):
    rows = [(1, "é +000000000000, a[at]b.org"), (None, None), (2, ""), (2, "")]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    plain_spans = "phone:2:15,card:3:15"
    no_pii_values = (0, 0, 0, 0, sha256().hexdigest(), "")
    pii_row = (
        1,
        0,
        0,
        1,
        1,
        sha256(plain_spans.encode()).hexdigest(),
        f"{plain_spans},email:17:27",
    )
    expected = [pii_row, *((doc_id, *no_pii_values) for doc_id, _ in rows[1:])]
    assert_rows_equal(plans.report_pii(spark, str(tmp_path)), expected)
