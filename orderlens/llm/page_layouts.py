"""Labelled pages for learning what main text looks like.

Pages seldom say which of their blocks are the article.  These pages do: their
paragraphs come from real pages, and are laid out anew under the elements and
class names that sites commonly use for articles, menus, notices, comments and
so on.  Each block is known to be main text or not.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

#: Elements around a whole page.
FRAMES = "; div.wrapper; div#page; div.container; div.site div.row; form#aspnetForm div; table tr td; section.layout; div#root div".split(";")
#: Elements around the main text.
ARTICLES = (
    "; article; article; main; main article; div.content; div#content; div.post; div.post-content; div.entry-content; "
    "div.article-body; section.story; div.text; div#main div; div@main; div.blog-post; div.page-content; div.body; "
    "article.post div.entry; div.news-detail; section; div.main-content; td.content; div.story-body; div; article section"
).split(";")
#: Blocks of the main text and how often each occurs.
TEXTS = {
    "p": 60, "h2": 6, "h3": 3, "ul li": 4, "ol li": 2, "blockquote p": 3, "blockquote": 1, "pre": 1, "figure figcaption": 2,
    "table tr td": 2, "dl dd": 1, "div": 4, "p.lead": 2, "section p": 3, "div.text p": 2, "div.paragraph": 1,
}
#: Everything else, by what it is: the elements around it, then those of its blocks.
OTHERS = {
    "menu": (
        "nav; nav ul; div.menu; ul.nav; div#navbar; div.navigation; div.breadcrumbs; header nav; ol.breadcrumb; div#menu ul; div.toc",
        "li a; a; li a; span a; div a; li; span; p",
    ),
    "header": (
        "header; div.header; div#header; div.masthead; div.site-header; div.top-bar; div.logo; header.page-header div",
        "p; div; h2; span; div.slogan; a; h1.site-title",
    ),
    "footer": ("footer; div.footer; div#footer; div.site-footer; div.copyright; footer div.legal; div.imprint", "p; div; ; small; li a; span"),
    "sidebar": (
        "aside; div.sidebar; div#sidebar; div.widget; div.related; div.recommended; aside.more; div.popular-posts; div.tags; "
        "section.related-articles; div.author-bio; div.trending",
        "p; li a; h3; div; h3 a; p a; li",
    ),
    "notice": (
        "div.cookie-notice; div.cookie-banner; div.notice; div.alert; div.popup; div.modal; div#consent; div.gdpr; div.newsletter; "
        "div.subscribe; div.message; section.notice; div@alert; div.paywall; aside.notice; div.disclaimer; div.warning",
        "p; div; ; span; h3; p",
    ),
    "advert": (
        "div.ad; div.ads; div.advert; div.advertisement; div.sponsored; div.promo; aside.ad; div.ad-container; div.banner-ad; "
        "section.advertisement; div#ad-top; div.sponsor; aside.promotion",
        "p; ; div; a; p a; h3; p",
    ),
    "form": ("form; div.search form; div.login; form.contact; div.signup form; form#search; form.subscribe fieldset", "label; p; div; ; legend; h3"),
    "comments": (
        "div.comments; section#comments; ol.comment-list li.comment; div.comment; div#disqus_thread; div.replies; "
        "div.reader-comments; section.comments article.comment; div.discussion; ul.comments li; div.responses; section.feedback",
        "p; p; div; h3; div.comment-body p; li; ",
    ),
    "share": ("div.share; ul.social; div.pagination; div.toolbar; div.social-links; footer.post-footer; div.meta-links", "li a; a; span; p"),
}
#: Kinds that come before the main text, within it, at its end but inside its elements, and after it.
PLACES = {
    "before": ("menu", "header", "notice", "advert", "share", "sidebar", "form"),
    "within": ("advert", "notice", "share", "sidebar", "form"),
    "closing": ("comments", "share", "form", "sidebar", "advert"),
    "after": ("comments", "sidebar", "footer", "form", "notice", "advert", "menu", "share"),
}
#: Marks main text in a labelled page; the character is no text and occurs on no page.
MARK = "\ue000"


def nested(elements: str, inside: str) -> str:
    """``inside`` within elements written as ``tag.class``, ``tag#id`` or ``tag@role``, outermost first."""
    opening, closing = [], []
    for element in elements.split():
        for sign, attribute in ((".", "class"), ("#", "id"), ("@", "role")):
            tag, found, value = element.partition(sign)
            if found:
                opening.append(f'<{tag} {attribute}="{value}">')
                break
        else:
            tag = element
            opening.append(f"<{tag}>")
        closing.append(f"</{tag}>")
    return "".join(opening) + inside + "".join(reversed(closing))


def _other(draw: random.Random, kind: str, texts: Sequence[str]) -> str:
    around, each = (draw.choice(x.split(";")) for x in OTHERS[kind])
    wordy = kind in ("comments", "advert", "notice", "sidebar", "header", "footer") and draw.random() < 0.6
    blocks = []
    for _ in range(draw.randint(2, 7) if kind in ("menu", "comments", "share") else draw.randint(1, 3)):
        words = draw.choice(texts).split()
        blocks.append(nested(each, " ".join(words[: draw.randint(5, 60) if wordy else draw.randint(1, 4)])))
    return nested(around, "".join(blocks))


def labelled_page(draw: random.Random, texts: Sequence[str]) -> str:
    """One page with texts drawn from ``texts``; every block of its main text begins with ``MARK``."""

    def others(place: str, most: int) -> str:
        return "".join(_other(draw, draw.choice(PLACES[place]), texts) for _ in range(draw.randint(0, most)))

    kinds, weights = list(TEXTS), list(TEXTS.values())
    headline = nested("h1", MARK + " ".join(draw.choice(texts).split()[: draw.randint(2, 12)]))
    main = [nested(draw.choice(["", "", "header"]), headline)] if draw.random() < 0.8 else []
    for _ in range(draw.choice([1, 2, 4, 8, 16])):
        text = draw.choice(texts)
        if draw.random() < 0.3:
            text = " ".join(text.split()[: draw.randint(1, 12)])
        main.append(nested(draw.choices(kinds, weights)[0], MARK + text))
        if draw.random() < 0.1:
            main.append(others("within", 1))
    inside = "".join(main) + (others("closing", 1) if draw.random() < 0.5 else "")
    body = others("before", 4) + nested(draw.choice(ARTICLES), inside) + others("after", 4)
    return f"<html><body>{nested(draw.choice(FRAMES), body)}</body></html>"
