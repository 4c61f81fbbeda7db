import time

from honeytrail.llm.webtext import extract_text, main_text

# Pages made up for the tests.
PARAGRAPHS = [f"Paragraph {i} of the article has quite a few words to read, as articles do, and &amp; signs." for i in range(6)]
SHOWN = [p.replace("&amp;", "&") for p in PARAGRAPHS]
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(12)) + "</ul>"


def test_layouts():
    body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    text = "\n".join(SHOWN)
    comments = '<div class="comments"><p>' + "I read this whole article and I think that it is right. " * 9 + "</p></div>"
    for page in (
        f"<html><head><title>T</title><style>p {{}}</style></head><body><nav>{MENU}</nav><article>{body}</article><footer>© T</footer></body></html>",
        f"<body><div id='menu'>{MENU}</div><div class='content'>{body}</div>{comments}<div class='cookie-notice'>We use cookies.</div></body>",
        f"<header><h1>Site</h1>{MENU}</header><main>{body}<form><input><button>Send</button></form></main><aside>More</aside>",
        f"<table><tr><td class=sidebar>{MENU}</td><td>{body}<script>if (a < b) document.write('<p>no</p>')</script></td></tr></table>",
        f"<body>{body.replace('</p>', '')}<div class=ad>Buy!</div></body>",
    ):
        assert main_text(page) == text, page[:80]


def test_names_that_describe_the_layout():
    body, text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS), "\n".join(SHOWN)
    side = f'<div class="left-sidebar">{MENU}</div>'
    for name in ("content has-sidebar", "no-sidebar", "elementor-widget-container", "content-sidebar-wrap", "page-with-comments"):
        assert main_text(f'<body><div class="{name}"><div>{body}</div>{side}</div><div class="site-footer">© T</div></body>') == text, name
    parts = "".join(f'<div class="elementor-widget-container"><p>{p}</p></div>' for p in PARAGRAPHS)
    assert main_text(f"<body><div>{parts}</div></body>") == text
    thread = '<div class="comments-area">' + "<p>I read this whole article and I think that it is right.</p>" * 40 + "</div>"
    assert main_text(f"<body><div>{body}</div>{thread}</body>") == text


def test_names_that_describe_comments():
    body, text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS), "\n".join(SHOWN)
    thread = '<div class="comments">' + "<p>I read this whole article and I think that it is right.</p>" * 40 + "</div>"
    for name in ("post comments-open", "article comment-count-3", "layout--comments-right"):
        assert main_text(f'<body><ul class="menu">{MENU}</ul><div class="{name}">{body}</div>{thread}</body>') == text, name


def test_forms():
    body, text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS), "\n".join(SHOWN)
    search = "<form><label>Search this site</label><input><button>Go</button></form>"
    reply = "<form><p>Write a comment</p><textarea>Your text</textarea></form>"
    assert main_text(f"<body><form id=aspnet><div>{search}</div><div>{body}</div></form></body>") == text
    assert main_text(f"<body>{search}<div>{body}{reply}</div></body>") == text


def test_unclosed_elements_take_linear_time():
    def seconds(n: int) -> float:
        start = time.process_time()
        assert main_text("<div>some text</section>" * n).count("some text") == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 20 * max(seconds(4000), 0.02)


def test_title_and_lead_outside_the_inner_container():
    body, text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS * 3), "\n".join(SHOWN * 3)
    lead = "What this article is about, in one sentence of some length."
    post = f"<div class=post><h1>Title</h1><div class=intro>{lead}</div><div class=entry>{body}</div></div>"
    links = f"<div><h3>Topics</h3>{MENU}</div>"
    for page in (post, f"<body>{links}{post}{links}<div>© T</div></body>",
                 f"<body>{links}<div><div><h1>Title</h1></div><div>{lead}</div><div><div>{body}</div></div></div>{links}</body>"):
        assert main_text(page) == f"Title\n{lead}\n{text}", page[:80]


def test_white_space_and_references():
    page = "<article><h1>A  &lt;title&gt;</h1><p>One\n\t two&nbsp;&#x41;<b>three</b>four<p>Fünf &copy;<br>six</article>"
    assert main_text(page) == "A <title>\nOne two Athreefour\nFünf © six"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "   "), (4, "u", "no markup at all"), (5, "u", "<p>open <b>tags <i>only"), (6, "u", "</div></p>"),
            (7, "u", "<div>" * 2000 + "deep" + "</div>" * 2000), (None, "u", "<p>" + "long " * 200_000), (7, "u", "<!-- <p>x</p> --><![CDATA[y]]><p>z</p>")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id bigint, url string, html string, text string")
    found = sorted((tuple(r) for r in extract_text(pages).collect()), key=str)
    assert all(n == len(text) for _, _, text, n in found)
    texts = sorted((str(i), text) for i, _, text, _ in found)
    assert texts == sorted([("1", ""), ("2", ""), ("3", ""), ("4", "no markup at all"), ("5", "open tags only"), ("6", ""), ("7", "deep"),
                            ("None", ("long " * 200_000).strip()), ("7", "z")])
    assert extract_text(pages.limit(0)).count() == 0
