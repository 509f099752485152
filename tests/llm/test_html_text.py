import random
import time

import pytest

from courtline.llm.html_text import classify, extract_pages, find_boilerplate, find_prose, main_text, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies for this and that
on the site, and it is what you have to live with as they say.</div><main><article><h1>A &amp; B</h1>
<p>This is the first part of the text, and it is as long as it has to be for the rules to see that it is prose.
<p>Short<br>one.</p><ul><li>Item &lt;one&gt;</li></ul><div class="ad">Buy</div></article>
<section id="comments"><p>I think that it is the best of all the texts that I have read on this site in a year.</p></section>
</main><aside>More of it</aside><form>Name <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == ("A & B This is the first part of the text, and it is as long as it has to be for the rules to see"
                               " that it is prose. Short one. Item <one>")
    assert main_text(None) == main_text("") == main_text("<nav><a>x</a></nav>") == ""
    assert main_text("<div class=menu><a href=x>All</a> <a href=y>links here</a></div><p>Text &am") == "Text &am"


PROSE = "This is a part of the text, and it is as long as it has to be for the rules to see that it is prose."


@pytest.mark.parametrize("page, text", [
    (f"<body><form id=aspnetForm><div class=menu><a href=/>Home</a></div><h1>Title</h1><p>{PROSE}<p>{PROSE}</form>",
     f"Title {PROSE} {PROSE}"),
    ("<form><h1>Title</h1><p>Short text.</p><button>Send</button></form>", "Title Short text."),
    (f"<div class='content has-sidebar'><p>{PROSE}</p><div class=sidebar>About us</div></div>", PROSE),
    (f"<div class=sidebar-layout><p>{PROSE}</p><p>{PROSE}</p><div class=sidebar>{PROSE}</div></div>", f"{PROSE} {PROSE}"),
    (f"<div class=ads-sticky><article><p>{PROSE}</p></article></div>", PROSE),
    (f"<form><main><p>{PROSE}</p></main><p>Name</p></form>", PROSE),
    (f"<article><header class=entry-header><h1>Title</h1></header><p>{PROSE}</p></article>", f"Title {PROSE}"),
    (f"<div class=post-header><h1>Title</h1></div><p>{PROSE}</p>", f"Title {PROSE}"),
    ("".join(f"<div class=widget><p>{PROSE}</p></div>" for _ in range(3)) + "<p>By us", " ".join([PROSE] * 3 + ["By us"])),
    (f"<p>{PROSE}</p><p>{PROSE}</p><form>Name <input> {PROSE}</form><div class=sidebar>About us</div>", f"{PROSE} {PROSE}"),
    (f"<div class=sidebar>{'<p>' + PROSE} <p>{PROSE}</div><h1>Title</h1><p>{PROSE[:80]}</p>", f"Title {PROSE[:80]}"),
    (f"<article><p>{PROSE}</p><ol class=commentlist><li>{PROSE}</li></ol><p class=by>By us</p></article>", f"{PROSE} By us"),
    (f"<article><div class=commentary><p>{PROSE}</p></div></article>", PROSE),
    (f"<form><h1>Title</h1><p>{PROSE}</p><p>Short.</p><table><tr><td>Your name<td><input></table><label>Mail</label> <input></form>",
     f"Title {PROSE} Short."),
    (f"<p>Short text.</p><div class=ad>{PROSE}</div><aside><article>{PROSE}</article></aside>", "Short text."),
])
def test_wrappers_of_the_main_text_are_not_boilerplate(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<br/>", "", "<body class=home><div>"])
def test_a_head_may_end_unwritten(start):
    head = "<html><head><meta charset=utf-8><title>Not this</title><noscript><img src=x></noscript><style>p{}</style>\n"
    assert main_text(f"{head}{start}{PROSE}") == PROSE


@pytest.mark.parametrize("text", [
    "Река течёт через весь город, и по вечерам на её берегах собираются люди, чтобы посмотреть на закат и поговорить.",
    "Rzeka płynie przez całe miasto, a wieczorami nad jej brzegami zbierają się ludzie, żeby popatrzeć na zachód słońca.",
    "这条河流穿过整个城市，每到傍晚，人们就聚集在河岸上，一边看日落，一边谈论当天发生的事情。",
    "नदी पूरे शहर से होकर बहती है और शाम को लोग उसके किनारे पर सूर्यास्त देखने और बातें करने के लिए इकट्ठा होते हैं।",
])
@pytest.mark.parametrize("beside", ["", f"<p>{PROSE}</p>"])
def test_prose_in_languages_without_known_stop_words(text, beside):
    links = "<div><a href=/a>One page</a> <a href=/b>Another page</a></div>"
    page = f"{links}<div><p>{text}</p><p>{text}</p><p>{text}</p></div>{links}{beside}"
    assert main_text(page) == " ".join([text] * 3 + [PROSE] * bool(beside))


def test_pages_each_get_a_result(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    rows = extract_pages(pages).collect()
    assert len(rows) == pages.count() and all(r.n_chars == len(r.text) for r in rows)
    odd = spark.createDataFrame([(1, None, None, 5), (1, None, None, 5), (2, "u", "<p>é 😀", 5)],
                                "page_id long, url string, html string, n_chars long")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_pages(odd).collect()] == [(1, "", 0), (1, "", 0), (2, "é 😀", 3)]
    assert extract_pages(odd.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<td>cell", "<tr><td>a<th>b", "<div>x", f"<div><p>{PROSE[:90]}", "<div>x</p></section>", "<form>a",
                                   "<!--", "<a ", '<a b="', "<![CDATA[", "</a b='", "<?", "<"])
@pytest.mark.parametrize("end", ["", " --> > x"])
def test_time_grows_in_step_with_odd_pages(piece, end):
    took = []
    for n in (4_000, 32_000):
        began = time.process_time()
        main_text("<table>" + piece * n + end)
        took.append(time.process_time() - began)
    assert took[1] < 24 * took[0] + 0.2


def test_a_table_of_unclosed_cells():
    cells = "".join(f"<td>cell {i}" for i in range(100_000))
    assert main_text(f"<p>{PROSE}</p><table><tr>{cells}</table>") == " ".join([PROSE, *(f"cell {i}" for i in range(100_000))])


def path(section):
    return (path(section.parent) if section.parent else []) + [section.number]


def common(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_open_blocks_take_the_label_of_the_nearest_neighbour():
    """Made-up tag soup, with every pair of blocks compared."""
    rng = random.Random(12)
    pieces = ["<div>", "</div>", "<td>", "<table>", "</table>", "<section class=sidebar>", "</section>", f"<p>{PROSE}", "<p>short", "<h2>head</h2>",
              "<li>item", "<a href=x>only a link</a><p>", "<nav>menu</nav>", "<article>", "</article>", "<form>", "</form>", "<p>Name <input>"]
    for _ in range(300):
        blocks, sections = page_blocks("".join(rng.choice(pieces) for _ in range(rng.randrange(60))))
        prose = find_prose(blocks)
        spare = find_boilerplate(blocks, sections, prose)
        first = [False if s or b.links or b.asks and not p else p or None for b, p, s in zip(blocks, prose, spare)]
        speaks = [f is not None and not s and not (b.asks and not f) for b, f, s in zip(blocks, first, spare)]
        paths = [path(b.section) for b in blocks]
        want = []
        for i, f in enumerate(first):
            near = [max((j for j in range(i) if speaks[j]), default=None), min((j for j in range(i + 1, len(blocks)) if speaks[j]), default=None)]
            best = min((j for j in near if j is not None), default=None,
                       key=lambda j: (-common(paths[i], paths[j]), abs(i - j), not first[j]))
            want.append(f if f is not None else best is None or first[best])
        classify(blocks, sections)
        assert [b.content for b in blocks] == want
