"""Synthetic pages with known main content, used to train a labeller on layouts missing from its sample of real pages."""

import html
import string
from collections.abc import Sequence
from random import Random

# Every block of main content starts with this private-use character.
MAIN_CONTENT_MARKER = "\ue000"

# The semantic HTML tag and common CSS class names for each page section.
PAGE_SECTIONS = {
    "menu": ("nav", "menu|navbar|main-nav|breadcrumbs"),
    "header": ("header", "header|masthead|site-header"),
    "footer": ("footer", "footer|site-footer|copyright"),
    "sidebar": ("aside", "sidebar|widget|related-posts"),
    "advert": ("div", "ad|advert|sponsored|promo"),
    "notice": ("div", "cookie-notice|consent|banner"),
    "comments": ("section", "comments|comment-list|replies"),
    "comment": ("article", "comment|reply"),
    "article": ("article", "article|post|entry-content|story|main"),
}
# Container templates for pages without semantic tags or meaningful class names.
PLAIN_TEMPLATES = (
    '<div class="{1}">{0}</div>',
    '<div>{0}</div>|<div class="{1}">{0}</div>',
    "<td>{0}</td>|<div>{0}</div>",
)


class SyntheticPageGenerator:
    """Generates HTML pages from a word list, with sections identified by semantic tag, by CSS class, or not at all."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._random = Random(seed)
        self._words = [html.escape(word) for word in words] or [
            self._letters() for _ in range(500)
        ]
        self._style = "semantic"
        self._plain_forms = PLAIN_TEMPLATES[0]

    def page(self) -> str:
        self._style = self._pick("semantic|classes|anonymous")
        self._plain_forms = self._random.choice(PLAIN_TEMPLATES)
        top = self._some(self._header, self._menu, self._notice, self._advert)
        main = self._article() + self._some(self._comments, self._advert, self._form)
        main = (
            f"<main>{main}</main>"
            if self._style == "semantic" and self._chance(0.4)
            else self._wrapped(main)
        )
        columns = self._random.sample([main, self._some(self._sidebar)], 2)
        middle = self._pick(
            "{}{}|{}{}|<div>{}{}</div>|<table><tr><td>{}</td><td>{}</td></tr></table>"
        ).format(*columns)
        if self._style != "anonymous" and self._chance(0.1):
            middle = self._pick(
                '<form>{}</form>|<div class="with-sidebar">{}</div>'
            ).format(middle)
        return f"<html><body>{self._wrapped(top + middle + self._some(self._footer, self._notice))}</body></html>"

    def _article(self) -> str:
        title = f"<h1>{MAIN_CONTENT_MARKER}{self._phrase(2, 12)}</h1>" * self._chance(
            0.85
        )
        title = (
            f"<header>{title}</header>"
            if self._style == "semantic" and self._chance(0.2)
            else title
        )
        paragraph_tag = self._pick("p|p|p|p|div")
        body = f"<{paragraph_tag}>{MAIN_CONTENT_MARKER}{self._prose(8, 120)}</{paragraph_tag}>"
        for _ in range(self._random.choice((0, 1, 2, 3, 4, 6, 9, 14))):
            template = self._pick(
                "<p>{long}</p>|" * 8
                + "<p>{short}.</p>|<h2>{short}</h2>|<h3>{short}</h3>|<pre>{short}</pre>"
                "|<ul><li>{short}</li><li>{long}</li></ul>|<ol><li>{short}</li></ol>|<blockquote>{long}</blockquote>"
                "|<p>{long} {link}</p>|<p>{short} {link}.</p>|<table><tr><th>{short}</th><td>{short}</td></tr></table>"
                "|<figure><figcaption>{short}</figcaption></figure>|<section><p>{long}</p></section>|{long}<hr>"
            )
            long_text = MAIN_CONTENT_MARKER + self._prose(4, 120)
            short_text = MAIN_CONTENT_MARKER + self._phrase(1, 7)
            body += template.replace("p>", f"{paragraph_tag}>").format(
                long=long_text, short=short_text, link=self._link()
            )
            if self._chance(0.08):
                body += self._random.choice(
                    (self._advert, self._sidebar, self._form, self._menu)
                )()
        inner_comments = self._comments() * (
            self._style != "anonymous" and self._chance(0.25)
        )
        if self._chance(0.15):
            return title + self._part("article", body)
        return self._part("article", title + self._wrapped(body) + inner_comments)

    def _menu(self) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 6))]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._part("menu", list_html if self._chance(0.7) else " | ".join(links))

    def _header(self) -> str:
        site_name = self._pick("<div>{}</div>|<p>{}</p>|<h2>{}</h2>|{}").format(
            self._phrase(1, 8)
        )
        return self._part("header", site_name + self._some(self._menu))

    def _footer(self) -> str:
        return self._part(
            "footer", self._pick("{}|<p>{}</p>|&copy; {}").format(self._prose(3, 30))
        )

    def _sidebar(self) -> str:
        templates = "<p>{text}</p>|<ul><li>{link}</li><li>{link}</li></ul>|<article><p>{link} {text}</p></article>"
        items = [
            self._pick(templates).format(link=self._link(), text=self._prose(5, 40))
            for _ in range(2)
        ]
        items = "".join(items).replace(
            "article>", "article>" if self._style == "semantic" else "div>"
        )
        return self._part(
            "sidebar", f"<h3>{self._phrase(1, 3)}</h3>" * self._chance(0.7) + items
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._prose(3, 25) + f" {self._link()}" * self._chance(0.5)
        )

    def _notice(self) -> str:
        button = f"<button>{self._phrase(1, 2)}</button>" * self._chance(0.6)
        return self._part(
            "notice", self._pick("{}|<p>{}</p>").format(self._prose(8, 40)) + button
        )

    def _form(self) -> str:
        fields = (
            f"<p>{self._prose(3, 20)}</p><label>{self._phrase(1, 3)}</label><input>"
        )
        return f"<form>{fields}</form>"

    def _comments(self) -> str:
        bodies = [
            f"<div>{self._phrase(1, 3)}</div>" * self._chance(0.7)
            + f"<p>{self._prose(3, 60)}</p>"
            for _ in range(self._random.randint(1, 4))
        ]
        if self._style != "anonymous" and self._chance(0.4):
            templates = '{}|<div class="content">{}</div>|<article>{}</article>'
            bodies = [self._pick(templates).format(body) for body in bodies]
        else:
            bodies = [self._part("comment", body) for body in bodies]
        return self._part(
            "comments",
            f"<h3>{self._phrase(1, 2)}</h3>" * self._chance(0.7) + "".join(bodies),
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, classes = PAGE_SECTIONS[section]
        if (
            self._style == "semantic"
            and tag not in ("div", "section")
            and section != "comment"
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        if self._style == "anonymous":
            return self._pick(self._plain_forms).format(inner_html, self._letters())
        tag = tag if self._style == "semantic" else "div"
        return f'<{tag} class="{self._pick(classes)}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        return (
            f'<div class="{self._letters()}">{inner_html}</div>'
            if self._chance(0.3)
            else inner_html
        )

    def _some(self, *builders) -> str:
        return "".join(
            builder()
            for builder in self._random.sample(builders, len(builders))
            if self._chance(0.6)
        )

    def _link(self) -> str:
        return f'<a href="/">{self._phrase(1, 4)}</a>'

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words).rstrip(".,") + "." * self._chance(0.9)

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _letters(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(4, 7))
        )

    def _pick(self, choices: str) -> str:
        return self._random.choice(choices.split("|"))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
