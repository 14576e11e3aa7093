"""Main text of web pages made up for the tests."""

from windfill.llm import html_text

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div class="post-content"><h1>Big news</h1><p>First  part &amp; more, long enough to read.<p>Second<br>part, also long enough.
<aside>Read also this</aside><section class="comments"><p>I don't agree with any of this, my friend.</p></section></div>
<div class="cookie-notice">We use cookies.</div><footer>&copy; me</footer><a href="cut"""


def test_article_without_its_surroundings(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "v", None), (3, None, ""), (4, "w", "<" * 5000)], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.extract(pages, html_text.train(pages)).collect()}
    assert got[1].text == "Big news\n\nFirst part & more, long enough to read.\n\nSecond part, also long enough."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == "" and len(got) == 4


def test_labels_of_unseen_layouts():
    texts = [f"Sentence number {k} about some matter of interest." for k in range(200)]
    model = html_text.fit(list(html_text.labelled_pages(texts, 300)))
    pairs = [(a, b) for page, truth in html_text.labelled_pages(texts, 100, seed=9) for a, b in zip(model.label(page), truth)]
    assert sum(a == b for a, b in pairs) >= 0.98 * len(pairs)
