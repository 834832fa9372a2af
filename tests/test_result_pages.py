"""Cards read from result pages; all pages are made up for the tests."""

from landlens.sources.result_pages import page_cards, parse_result_pages

GOOD = '<span class="ct_date">Hôm nay</span><span class="ct_dis">Phố A, Hà Nội</span>'


def page(*cards):
    return '<div class="content-items">' + "".join(f'<div class="content-item">{c}</div>' for c in cards) + "</div>"


def test_texts_are_read_as_they_are():
    rich = GOOD + '<p class="big ct_dt">  72,5  m² &lt;b&gt; &amp;amp; &#233;\n</p><b class="ct_kt"></b><i class="ct_price">5 <br><u>tỷ</u></i>'
    card, = page_cards(page(rich))
    assert card["area_text"] == "72,5  m² <b> &amp; é"
    assert card["size_text"] == "" and "road_text" not in card and card["price_text"] == "5 tỷ"
    assert not card["has_parking"]


def test_a_broken_card_leaves_the_others():
    cards = page_cards(page(GOOD, '<span class="ct_date">x</span>', '<span class="ct_dis">y</span>', "", "<p><b>" + GOOD, '<img class="parking">' + GOOD))
    assert [c["has_parking"] for c in cards] == [False, False, True]


def test_only_cards_of_the_list_count():
    outside = f'<div class="content-item">{GOOD}</div>'
    twice = GOOD + '<span class="ct_date">other</span>'
    cards = page_cards(outside + page(twice) + outside + "</div></p>")
    assert [c["date_text"] for c in cards] == ["Hôm nay"]
    assert page_cards(None) == page_cards("") == page_cards("<div") == []
    assert len(page_cards(f'<div class="content-items"><div class="content-item">{GOOD}')) == 1


def test_rows_are_typed(spark):
    given = '<div class="content-item" data-page="{}" data-index="3" data-crawled-at="2025-03-01T10:00:00.000001Z">' + GOOD + "</div>"
    html = f'<div class="content-items">{given.format(7)}{given.format("x")}</div>'
    pages = spark.createDataFrame([(html, 1), (None, 2), ("", 3)], "html string, page_no int")
    rows = parse_result_pages(pages).collect()
    assert [(r.page_no, r.post_index, r.crawled_at.microsecond, r.price_text) for r in rows] == [(7, 3, 1, None), (None, 3, 1, None)]
    assert parse_result_pages(pages.filter("false")).count() == 0
