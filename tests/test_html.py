"""Tests for HTML extraction. All markup is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import html as standard_html
from html.entities import html5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from waitwatch.functions import html


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [value for (value,) in df.select(expression(col("text"))).collect()]


def entries(page):
    return html.drop_placeholder(
        html.extract_option_texts(
            html.dropdown(html.strip_comments_and_scripts(page), "pick")
        )
    )


def result(page):
    return html.extract_element_text(html.strip_comments_and_scripts(page), "range")


DROPDOWN_CASES = {
    '<select id="pick"><option>-</option><option value="1">A &amp; B</option></select>': [
        "A & B"
    ],
    "<SELECT CLASS='x' ID='pick'><OPTION></OPTION><OPTION>\n A \t B </OPTION><OPTION></OPTION></SELECT>": [
        "A B",
        "",
    ],
    "<select id = pick required><option>-<option>A<optgroup label=x><option>B</optgroup></select>": [
        "A",
        "B",
    ],
    '<select title="a > b" id="pick"><option>-</option><option title="x>y">1 < 2</option></select>': [
        "1 < 2"
    ],
    '<select id="pick"><option>-</option><option>A&nbsp;</option><option>&#32;B</option>': [
        "A\xa0",
        "B",
    ],
    '<select id="pick"><option>-</option><!-- <option>A</option> --><option><b>B</b></option></select>': [
        "B"
    ],
    '<script>"<!--"</script><select id="pick"><option>-<option>A</select><!-- <script> -->': [
        "A"
    ],
    '<select id="pick"><option>-<option>A</select><select id="pick"><option>-<option>B</select>': [
        "A"
    ],
    """<select data-id="pick" title=' id="pick"' id="picker"><option>-<option>A</select>""": [],
    '<select id="PICK"><option>-<option>A</select><selection id="pick"><option>-<option>A': [],
    '<!-- <select id="pick"><option>-<option>A</select>': [],
    '<select id="pick"></select>': [],
    None: None,
}

RESULT_CASES = {
    '<div class="range"><span>13.5</span><br><span>Months</span></div>': "13.5 Months",
    "<P CLASS='a\trange b'>1<B>2</B><BR/>Days</p>after": "12 Days",
    '<div class="range"><div><div>1</div>2</div>3</div>4': "1 2 3",
    '<b class=range>1<br>2<b title="</b>">3</b></b>4': "1 23",
    '<span class="range">a<pre>b</pre>&nbsp; &lt;p&gt;c</span>': "ab <p>c",
    '<div class="range">never <i>closed': "never closed",
    '<div class="range"></div><div class="range">later</div>': "",
    '<input class="range">after': "",
    '<div class="range-note date-range" data-class="range">x</div>': None,
    "<div title='class=\"range\"'>x</div>": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize(
    ("expression", "cases"),
    [(entries, DROPDOWN_CASES), (result, RESULT_CASES)],
    ids=["dropdowns", "results"],
)
def test_extraction(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_large_pages_are_parsed_without_truncation(spark):
    noise = (
        "<!--"
        + "- " * 50_000
        + "--><script>"
        + "a<b;" * 50_000
        + "</script><p "
        + "a=b " * 20_000
        + ">"
    )
    noise += "a<b " * 50_000
    options = "".join(f"<option>{number}</option>" for number in range(20_000))
    nested = "<div>" * 3_000 + "deep" + "</div>" * 3_000
    page = f'{noise}<select id="pick">{options}</select><div class="range">{nested}end</div>outside'
    assert evaluate(spark, entries, [page]) == [
        [str(number) for number in range(1, 20_000)]
    ]
    assert evaluate(spark, result, [page]) == ["deep end"]


def test_every_named_entity_is_decoded(spark):
    entities = [f"&{name}" for name in html5 if name.endswith(";")]
    assert evaluate(spark, html.decode_entities, entities) == [
        standard_html.unescape(entity) for entity in entities
    ]


FRAGMENTS = [
    *"&amp; &lt; lt; &; &zzz; &#; &#x; &#0; &#65; &#0000000065; &#X41; &#150; &#129; &#xD800; &#xFEFF;".split(),
    *f"&#x1F600; &#1114112; &#{'9' * 30}; &#x{'F' * 30}; é $1\\".split(),
    "& ",
]


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join),
        min_size=40,
        max_size=40,
    )
)
def test_entities_are_decoded_once_and_match_stdlib_unescape(spark, texts):
    texts += FRAGMENTS
    assert evaluate(spark, html.decode_entities, texts) == [
        standard_html.unescape(text) for text in texts
    ]
