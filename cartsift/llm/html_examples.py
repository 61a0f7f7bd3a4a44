"""Web pages composed from common layouts, with their main text marked, to learn its surroundings from.

The pages are made up: their words are random letters, so that only the layout can be learned.
"""

from __future__ import annotations

import random

#: Put before every piece of main text; a private character that real pages don't use.
MARK = ""


def _words(r: random.Random, low: int, high: int) -> str:
    return " ".join("".join(r.choice("etaoinshrdlu") for _ in range(r.randint(2, 9))) for _ in range(r.randint(low, high))).capitalize() + r.choice(("", ".", ".", "!"))


def _named(r: random.Random, tags: str, names: str, inner: str) -> str:
    """An element of one of the tags, mostly with one of the names."""
    tag, name = r.choice(tags.split()), r.choice(names.split())
    shown = r.choice((f' class="{name}"', f' id="{name}"', f' class="{r.choice(("box", "c1", "wrap", "site"))} {name}"')) if tag == "div" or r.random() < 0.5 else ""
    return f"<{tag}{shown}>{inner}</{tag}>"


def _links(r: random.Random, n: int) -> str:
    items = [f'<a href="/{i}">{_words(r, 1, 4)}</a>' for i in range(n)]
    return r.choice((lambda: "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>", lambda: " ".join(items)))()


def _paragraphs(r: random.Random, n: int, low: int = 3, high: int = 80) -> str:
    return "".join(f"<p>{_words(r, low, high)}</p>" for _ in range(n))


def _clutter(r: random.Random, kind: str) -> str:
    text = r.choice((lambda: _words(r, 2, 40), lambda: _paragraphs(r, r.randint(1, 3), 2, 40), lambda: f"<h3>{_words(r, 1, 4)}</h3>" + _paragraphs(r, 1, 2, 30), lambda: f"<h3>{_words(r, 1, 4)}</h3>" + _links(r, r.randint(2, 8))))()
    if kind == "menu":
        return _named(r, "nav nav div ul", "nav menu navbar breadcrumb main-menu top-nav pagination", _links(r, r.randint(2, 12)))
    if kind == "header":
        return _named(r, "header header div", "header site-header masthead banner topbar", r.choice(("", f"<h1>{_words(r, 1, 4)}</h1>")) + r.choice((text, _clutter(r, "menu"))))
    if kind == "footer":
        return _named(r, "footer footer div", "footer site-footer copyright colophon page-footer", r.choice(("&copy; ", "")) + text)
    if kind == "sidebar":
        return _named(r, "aside aside div section", "sidebar right-rail widget related related-posts recommended side-bar", text)
    if kind == "advert":
        return _named(r, "div div aside section", "ad ads advert advertisement sponsored promo ad-slot banner-ad", text)
    if kind == "notice":
        return _named(r, "div div section dialog", "notice cookie-notice cookie-banner consent alert popup gdpr site-notice", text + r.choice(("", "<button>Ok</button>")))
    if kind == "form":
        return f"<form{r.choice(('', ' class=newsletter', ' id=search'))}>{r.choice(('<label>', '<p>'))}{_words(r, 1, 20)}<input name=q><button>Go</button></form>"
    if kind == "share":
        return _named(r, "div ul", "share social share-buttons tags post-meta", _links(r, r.randint(2, 5)))
    remark = [_named(r, "div li article div", "comment comment-body reply", r.choice((_words(r, 2, 50), _paragraphs(r, r.randint(1, 3), 2, 50)))) for _ in range(r.randint(1, 8))]
    return _named(r, "section div section ol", "comments comment-list responses discussion reader-comments", r.choice(("", f"<h2>{_words(r, 1, 3)}</h2>")) + "".join(remark))


def _main_block(r: random.Random) -> str:
    text = MARK + _words(r, 1, 90)
    if r.random() < 0.2:
        text += f' <a href="/x">{_words(r, 1, 5)}</a> ' + _words(r, 1, 20)
    pick = r.random()
    if pick < 0.7:
        return f"<p>{text}</p>" if r.random() < 0.9 else f"<p><b>{text}<br>"
    if pick < 0.8:
        return f"<h2>{MARK}{_words(r, 1, 8)}</h2>"
    if pick < 0.88:
        return "<ul>" + "".join(f"<li>{MARK}{_words(r, 1, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>"
    if pick < 0.94:
        return r.choice((f"<blockquote><p>{text}</p></blockquote>", f"<pre>{text}</pre>", f"<figure><img src=x><figcaption>{text}</figcaption></figure>", f"<div>{text}</div>"))
    return "<table>" + "".join(f"<tr><td>{MARK}{_words(r, 1, 5)}</td><td>{MARK}{_words(r, 1, 5)}</td></tr>" for _ in range(r.randint(2, 5))) + "</table>"


def example_page(seed: int) -> str:
    r = random.Random(seed)
    blocks = [_main_block(r) for _ in range(r.choice((0, 1, 1, 2, 3, 5, 8, 15, 30)))]
    for _ in range(r.choice((0, 0, 0, 1, 2))):
        blocks.insert(r.randint(0, len(blocks)), _clutter(r, r.choice(("advert", "share", "sidebar", "form", "notice"))))
    title = r.choice((f"<h1>{MARK}{_words(r, 2, 12)}</h1>", f"<header><h1>{MARK}{_words(r, 2, 12)}</h1></header>", f"<h1>{MARK}{_words(r, 2, 12)}</h1>"))
    inside = title + "".join(blocks)
    if r.random() < 0.2:
        inside += _clutter(r, "comments")
    article = _named(r, "article article main div div section", "content post article entry-content story post-body main-content", inside)
    for _ in range(r.choice((0, 0, 1, 2))):
        article = _named(r, "main div div", "main wrapper container page content", article + r.choice(("", _clutter(r, r.choice(("sidebar", "comments", "advert"))))))
    before = "".join(_clutter(r, k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if r.random() < 0.4)
    after = "".join(_clutter(r, k) for k in ("comments", "sidebar", "advert", "form", "menu", "notice", "footer") if r.random() < 0.4)
    return f"<!DOCTYPE html><html><head><title>{_words(r, 2, 8)}</title><style>p{{}}</style></head><body>{before}{article}{after}" + r.choice(("</body></html>", ""))
