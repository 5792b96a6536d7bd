"""Made-up web pages with known main text, from which the block labeller learns.

Each page puts a few paragraphs of invented words into one of many layouts, with menus, notices, adverts and comments
around and inside the article.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from cohortspark.llm.html_blocks import Block, blocks

ARTICLE = "article main div.content div.post-content div.article-body div.entry-content div.story section.text div.body div.main td.content".split()
#: Parts that are no main text: how they are marked up, and phrases that often stand in them.
AROUND = {
    "menu": ("nav div.menu ul.navigation div.breadcrumbs div.nav div.topbar ul.links",
             "Home|About us|Contact|Products|News|Sports|Next page|Previous|Sign in|Search|All topics"),
    "header": ("header div.header div.site-header div.masthead div.logo", "Welcome to our site|The daily news|Skip to content|Log in"),
    "sidebar": ("aside div.sidebar div.widget div.related div.recommended div.trending div.tags div.share div.social div.author-bio",
                "Related articles|Most read|Follow us|Share this|Tags|Archive|Popular posts|Read more|You may also like"),
    "notice": ("div.cookie-notice div.banner div.consent div.newsletter div.alert div.popup div.notice div.paywall",
               "We use cookies to improve your experience|Accept all|Subscribe to our newsletter|Your privacy|Please enable JavaScript"),
    "advert": ("div.ad div.ads div.advert div.advertisement div.sponsored div.promo ins.adsbygoogle", "Advertisement|Sponsored|Buy now|Special offer|Shop the sale"),
    "form": ("form div.form fieldset div.search div.login", "Enter your email|Search|Submit|Password|Send|Name"),
    "comments": ("div.comments section.comments div.comment ol.comment-list div.reply div.discussion div.responses",
                 "Leave a reply|3 comments|Great article, thanks|I disagree with this|Reply|Posted by guest"),
    "footer": ("footer div.footer div.site-footer div.copyright div.legal div.colophon",
               "Copyright 2020 All rights reserved|Terms of use|Privacy policy|Imprint|Powered by"),
}
MARK = "¤"


@cache
def _vocabulary() -> np.ndarray:
    rng = np.random.default_rng(1)
    letters = np.array(list("aaeeeeiioouunnrrttssllddmhcgpbfkwvéüñ"))
    return np.array(["".join(rng.choice(letters, n)) for n in rng.integers(1, 12, 5000)])


def _prose(rng: np.random.Generator, words: int) -> str:
    chosen = rng.choice(_vocabulary(), words)
    if rng.random() < 0.03:
        chosen[:] = chosen[0]
    ends = ["", "", "", "", ",", "."] + ["!", " |", "###"] * (rng.random() < 0.2)
    text = " ".join(w + ends[e] for w, e in zip(chosen, rng.integers(0, len(ends), words)))
    return text.upper() if rng.random() < 0.1 else text.capitalize()


def _element(mark: str, inside: str) -> str:
    tag, _, name = mark.partition(".")
    return f'<{tag} class="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"


def _around(rng: np.random.Generator, kind: str) -> str:
    marks, phrases = AROUND[kind]
    mark, phrases = rng.choice(marks.split()), phrases.split("|")
    lines = [str(rng.choice(phrases)) if rng.random() < 0.5 else _prose(rng, int(rng.integers(1, 6 if kind in ("menu", "form") else 40)))
             for _ in range(rng.integers(1, 7))]
    if kind == "menu" or rng.random() < 0.2:
        return _element(mark, "<ul>" + "".join(f'<li><a href="/x">{x}</a></li>' for x in lines) + "</ul>")
    if rng.random() < 0.4:
        return _element(mark, " ".join(lines))
    return _element(mark, "".join(_element(rng.choice(["p", "div", "h3", "span", "li"]), x) for x in lines))


def _page(rng: np.random.Generator) -> str:
    inside = [_element("h1", MARK + _prose(rng, int(rng.integers(2, 12))))] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, 9)):
        tag = rng.choice(["p", "p", "p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"])
        text = MARK + _prose(rng, int(rng.integers(1, 8) if tag in ("h2", "td") or rng.random() < 0.15 else rng.integers(8, 90)))
        inside.append(f"<p><b>{text}<br>" if rng.random() < 0.1 else _element(tag, text))
        if rng.random() < 0.12:
            inside.append(_around(rng, rng.choice(["advert", "sidebar", "notice", "form", "comments"])))
    article = _element(rng.choice(ARTICLE[:2] if rng.random() < 0.5 else ARTICLE), "".join(inside))
    if rng.random() < 0.3:
        article = _element(rng.choice(["div.wrapper", "div.page", "div.container", "main", "div"]), article)
    before = [_around(rng, k) for k in ("notice", "header", "menu", "advert", "sidebar") if rng.random() < 0.5]
    after = [_around(rng, k) for k in ("comments", "sidebar", "advert", "form", "menu", "footer") if rng.random() < 0.5]
    return "<html><body>" + "".join(before) + article + "".join(after) + "</body></html>"


def labelled_pages(n: int, seed: int = 0) -> list[tuple[list[Block], list[bool]]]:
    """``n`` pages as blocks, each with whether it is main text."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        found = blocks(_page(rng))
        out.append(([b._replace(text=b.text.replace(MARK, "")) for b in found], [MARK in b.text for b in found]))
    return out
