"""Labelled pages that the main-text model is trained on.

The pages are composed for this purpose.  Each takes one of several common
layouts and fills it with sentences of random made-up words, so that the model
cannot lean on a vocabulary.  What belongs to the article is marked.
"""

from __future__ import annotations

import random

#: Openings of the element that holds the article; {} is its content.
ARTICLE = ("<article>{}</article>", "<main>{}</main>", "<main><article class='post'>{}</article></main>",
           "<div class='content'>{}</div>", "<div id='main-content'>{}</div>", "<div class='entry-content'>{}</div>",
           "<div class='article-body'>{}</div>", "<section class='story'>{}</section>", "<div>{}</div>",
           "<div role='main'>{}</div>", "<table><tr><td class='text'>{}</td></tr></table>", "{}")
MENU = ("<nav>{}</nav>", "<div class='menu'>{}</div>", "<div id='navigation'>{}</div>", "<header>{}</header>",
        "<nav class='breadcrumb'>{}</nav>", "<div class='top-bar'>{}</div>")
ASIDE = ("<aside>{}</aside>", "<div class='sidebar'>{}</div>", "<div class='related'>{}</div>",
         "<div id='side'>{}</div>", "<section class='widget'>{}</section>", "<div class='share social'>{}</div>")
NOTICE = ("<div class='ad'>{}</div>", "<div class='advert'>{}</div>", "<div class='banner promo'>{}</div>",
          "<div id='cookie-notice'>{}</div>", "<div class='sponsored'>{}</div>", "<div class='newsletter'>{}</div>",
          "<div role='alert' class='notice'>{}</div>", "<div class='popup consent'>{}</div>")
FORM = ("<form>{}<input name='q'></form>", "<form class='search'><label>{}</label></form>",
        "<form><p>{}</p><button>Send</button></form>")
COMMENTS = ("<div id='comments'>{}</div>", "<section class='comments'>{}</section>", "<ol class='comment-list'>{}</ol>",
            "<div class='discussion replies'>{}</div>")
FOOTER = ("<footer>{}</footer>", "<div class='footer'>{}</div>", "<div id='copyright'>{}</div>")


class _Writer:
    def __init__(self, seed: int):
        self.pick = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        letters = "aeioutnrsldmkpéöñ"
        return " ".join("".join(self.pick.choices(letters, k=self.pick.randint(1, 9)))
                        for _ in range(self.pick.randint(least, most)))

    def prose(self, most: int = 6) -> str:
        return " ".join(self.words(1, 22).capitalize() + "." for _ in range(self.pick.randint(1, most)))

    def links(self) -> str:
        link = "<li><a href='/x'>{}</a></li>" if self.pick.random() < 0.7 else "<a href='/x'>{}</a> "
        items = "".join(link.format(self.words(1, 3)) for _ in range(self.pick.randint(2, 8)))
        return f"<ul>{items}</ul>" if link.startswith("<li>") else f"<div>{items}</div>"

    def article(self) -> str:
        """Article content; \\x02 before a block marks it as main text."""
        parts = [f"<h1>\x02{self.words(2, 14)}</h1>"] * (self.pick.random() < 0.9)
        for _ in range(self.pick.randint(1, 12)):
            kind = self.pick.random()
            if kind < 0.75:
                parts.append(f"<p>\x02{self.prose()}</p>")
            elif kind < 0.85:
                parts.append(f"<h2>\x02{self.words(1, 8)}</h2>")
            elif kind < 0.93:
                parts.append("<ul>" + "".join(f"<li>\x02{self.words(2, 15)}</li>" for _ in range(3)) + "</ul>")
            else:
                parts.append(f"<blockquote>\x02{self.prose(2)}</blockquote>")
            if self.pick.random() < 0.06:
                parts.append(self.other(NOTICE))
        return "".join(parts)

    def other(self, holders: tuple[str, ...]) -> str:
        if holders in (MENU,) or holders is ASIDE and self.pick.random() < 0.6:
            content = self.links()
        elif holders is COMMENTS:
            content = "".join(f"<div class='comment'><p>{self.prose(3)}</p></div>" for _ in range(self.pick.randint(1, 5)))
        elif holders is FOOTER:
            content = self.pick.choice(("&copy; ", "Copyright ", "")) + self.words(1, 5) + " &middot; " + self.prose(2)
        else:
            content = self.pick.choice((self.prose(2), f"<p>{self.prose(2)}</p>", self.words(1, 6)))
        return self.pick.choice(holders).format(content)

    def page(self) -> str:
        def maybe(holders: tuple[str, ...], chance: float) -> str:
            return self.other(holders) if self.pick.random() < chance else ""

        before = maybe(MENU, 0.9) + maybe(NOTICE, 0.4) + maybe(FORM, 0.2) + maybe(ASIDE, 0.2)
        after = maybe(NOTICE, 0.2) + maybe(ASIDE, 0.4) + maybe(COMMENTS, 0.4) + maybe(FORM, 0.2) + maybe(FOOTER, 0.9)
        return f"<html><body>{before}{self.pick.choice(ARTICLE).format(self.article())}{after}</body></html>"


#: Stands in front of every block that belongs to the article.
MARK = "\x02"


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """Pages whose article blocks start with ``MARK``."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
