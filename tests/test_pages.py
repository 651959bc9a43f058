from estatelake.functions.html import element_text, parse, text_lines
from estatelake.operators import pages


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, crawl_id string, page_no int, source string, url string, "
                                       "http_status int, html string")


HEAD = ('<html><head><script>var tpl="<article class=\\"listing-card\\">ghost</article>";</script>'
        '<style>.x{}</style></head><body><nav><ul><li><a>Home</a><li><a>Buy</a></ul></nav>')


def test_text_lines_blocks_entities_and_scripts():
    root = parse("<div>A &amp; B<br>C<p>D<div>E</div><script>x<y</script>  </div><span> F </span>")
    assert text_lines(root) == ["A & B", "C", "D", "E", "F"]
    assert element_text(None) is None


def test_positional_round_trip(spark):
    cards = [("Villa 1", "100", "New Cairo", "Road 9", "282 m²", "4", "1"),
             ("  Apt &amp; garden  ", "200", "Alex", "X", "90 m²", "2", None)]
    html = HEAD
    for t, p, city, street, a, b, c in cards:
        items = "".join(f"<li>{v}</li>" for v in (a, b, c) if v is not None)
        html += (f'<article class="listing-card"><data value="{p}">{p} EGP</data><div class="listing-card-details">'
                 f'<h2>{t}</h2><div class="text-caption-1 text-gray__dark_2">{city}<br>/<br>{street}</div>'
                 f'<ul class="list-none">{items}</ul></div></article>')
    html += '<article class="other">not a card</article></body></html>'
    df = _pages(spark, [(1, "c", 1, "positional", "u", 200, html), (2, "c", 2, "positional", "u", 503, None)])
    got = [tuple(r) for r in pages.positional_rows(pages.layout_facts(df, "positional")).orderBy("position")
           .select("position", "title", "price", "location", "area", "bedrooms", "bathrooms").collect()]
    assert got == [(1, "Villa 1", "100", "New Cairo\n/\nRoad 9", "282 m²", "4", "1"),
                   (2, "Apt & garden", "200", "Alex\n/\nX", "90 m²", "2", None)]


def test_labelled_selectors_and_span_fill(spark):
    html = HEAD + (
        '<article><h2><a>T1</a></h2><span aria-label="Price">EGP 7,726,000</span>'
        '<div aria-label="Location">Zone, New Cairo, Cairo</div><span aria-label="Beds">2</span>'
        '<span aria-label="Baths">1</span><span aria-label="Area">123 Sq. M.</span></article>'
        '<article><h2></h2><span data-testid="price">From 106,850 EGP</span><div aria-label="Title here">T2</div>'
        '<div data-testid="location-x">Alex</div><div class="meta"><span>2 beds 1 bath</span><span></span>'
        '<span>90 m²</span></div></article>'
        '<article><span aria-label="price">EGP 1</span></article>'
        '<article><h2>T4</h2><span aria-label="Area label"></span></article></body></html>')
    df = _pages(spark, [(5, "c", 1, "labelled", "u", 200, html)])
    got = {r["position"]: r for r in pages.labelled_rows(pages.layout_facts(df, "labelled")).collect()}
    assert sorted(got) == [1, 2, 4]
    assert (got[1]["title"], got[1]["price"], got[1]["area"], got[1]["bedrooms"], got[1]["bathrooms"]) == (
        "T1", "EGP 7,726,000", "123 Sq. M.", "2", "1")
    assert (got[2]["title"], got[2]["price"], got[2]["location"]) == ("T2", "From 106,850 EGP", "Alex")
    assert (got[2]["bedrooms"], got[2]["area"], got[2]["bathrooms"]) == ("2 beds 1 bath", "90 m²", None)
    assert got[4]["area"] == "Area label"


def test_text_cards_lines_and_parse(spark):
    html = HEAD + (
        '<ul><article><p>EGP 21,611,000<div>Duplex 366m with down payment</div><div>5 Beds</div><p>3 Baths'
        '<div>1,250 m²</div><div>6th of October, Giza</div><p>2 hours ago</article>'
        '<li><article><p>No price<div>Long title of the card</div><div>٣ beds</div><p>x</article></li>'
        '<article><p>only</article></ul></body></html>')
    df = _pages(spark, [(9, "c", 1, "textcards", "u", 200, html)])
    lines = pages.card_lines(pages.layout_facts(df, "textcards"))
    got = {r["position"]: r for r in pages.parse_card_lines(lines).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[2]["element"] == "li" and got[3]["element"] == "article"
    r = got[1]
    assert (r["price"], r["title"], r["location"], r["area"], r["bedrooms"], r["bathrooms"]) == (
        "EGP 21,611,000", "Duplex 366m with down payment", "6th of October, Giza", "250", "5", "3")
    r = got[3]
    assert (r["price"], r["title"], r["bedrooms"], r["area"]) == ("N/A", "Long title of the card", "٣", "N/A")


def test_embedded_listings_skip_empty_property(spark):
    doc = ('{"props": {"pageProps": {"searchResult": {"listings": ['
           '{"property": {"title": "A", "price": {"value": 32043000}, "location": {"full_name": "X, Y"}, '
           '"size": {"value": 384.5}, "property_type": "Villa", "bedrooms": 5, "bathrooms": null}}, '
           '{"property": {}}, {"property": null}, '
           '{"property": {"title": "B", "price": null, "location": null, "size": {"value": 1}}}]}}}}')
    html = (f'<html><head><meta itemprop="numberOfItems" content="40"></head><body>'
            f'<script id="__NEXT_DATA__" type="application/json">{doc}</script></body></html>')
    df = _pages(spark, [(3, "c", 1, "embedded", "u", 200, html)])
    got = {r["position"]: r for r in pages.embedded_rows(pages.layout_facts(df, "embedded")).collect()}
    assert sorted(got) == [1, 4]
    assert (got[1]["price"], got[1]["area"], got[1]["bedrooms"], got[1]["bathrooms"]) == ("32043000", "384.5", "5",
                                                                                          None)
    assert (got[4]["title"], got[4]["price"], got[4]["location"]) == ("B", None, None)


def test_strip_price_tokens(spark):
    from pyspark.sql import functions as F

    vals = ["From 3,100,000 EGP", "EGP 1.5M", None, "EGP 4,500,000", " 12 ", "N/A", "from 5"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(pages.strip_price_tokens(F.col("p"))).collect()]
    assert got == [3100000.0, None, None, 4500000.0, 12.0, None, None]
