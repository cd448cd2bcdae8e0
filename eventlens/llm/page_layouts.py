"""Invented web pages whose main text is known, for training and testing the extraction."""

from __future__ import annotations

import random

SYLLABLES = "an be co de en fi ga ho in ka le mi no or pa qu ra se ti un ve wi".split()
SIDE_PARTS = {
    "nav": ["nav", "menu", "navbar", "main-navigation", "breadcrumbs"], "header": ["header", "masthead", "site-header", "topbar"],
    "footer": ["footer", "site-footer", "bottom"], "aside": ["sidebar", "widget-area", "related", "recommended", "popular"],
    "ad": ["ad", "ads", "advert", "banner", "sponsored", "promo"], "notice": ["cookie-notice", "consent", "alert", "popup", "gdpr-banner"],
    "form": ["newsletter", "search", "login", "subscribe", "contact-form"], "share": ["share", "social", "tags", "author-bio", "post-meta"],
    "comments": ["comments", "comment-list", "discussion", "replies", "respond"],
}
MAIN_CLASSES = ["content", "post", "entry-content", "article-body", "story", "main", "text", "page-content"]


class Layout:
    """Builds one page; elements that hold main text carry a ``data-main`` attribute."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        marked = [w + rng.choice([",", ".", ".", ""]) if rng.random() < 0.15 else w for w in out]
        return " ".join(marked).capitalize() + rng.choice([".", ".", ""])

    def element(self, tag: str, names: list[str], inner: str, named: float = 0.85) -> str:
        attribute = f' {self.rng.choice(["class", "class", "id"])}="{self.rng.choice(names)}"' if names and self.rng.random() < named else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def side(self, kind: str) -> str:
        rng = self.rng
        links = "".join(f'<li><a href="/{i}">{self.words(1, 4)}</a></li>' for i in range(rng.randint(3, 12)))
        semantic = rng.random() < 0.6
        tag = kind if semantic and kind in ("nav", "header", "footer", "aside", "form") else "div"
        if kind == "comments":
            notes = "".join(self.element("div", ["comment", "reply"], f"<p>{self.words(4, 60)}</p>") for _ in range(rng.randint(1, 7)))
            return self.element(rng.choice(["div", "section"]), SIDE_PARTS[kind], f"<h3>{self.words(1, 2)}</h3>{notes}", 1)
        if kind in ("ad", "notice"):
            plain = self.words(3, 30)
            return self.element(rng.choice(["div", "div", "aside", "section"]), SIDE_PARTS[kind], rng.choice([plain, f"<p>{plain}</p>"]), 1)
        if kind == "form":
            return self.element(tag, SIDE_PARTS[kind], f"<p>{self.words(2, 15)}</p><label>{self.words(1, 2)}</label><input type=text>", 0.9)
        inner = rng.choice([f"<ul>{links}</ul>", f"<ul>{links}</ul>", f"<h3>{self.words(1, 3)}</h3><ul>{links}</ul>", f"&copy; {self.words(3, 25)}"])
        if kind in ("aside", "share", "header") and rng.random() < 0.5:
            inner = f"<p>{self.words(2, 40)}</p>"
        return self.element(tag, SIDE_PARTS[kind], inner, 0.7 if tag != "div" else 1)

    def main(self) -> tuple[str, list[str]]:
        rng, parts, texts = self.rng, [], []

        def add(tag: str, text: str) -> None:
            texts.append(text)
            end = "" if tag == "p" and rng.random() < 0.15 else f"</{tag}>"
            inner = f"<b>{text}</b>" if rng.random() < 0.1 else text
            parts.append(f"<{tag} data-main>{inner}{end}")

        if rng.random() < 0.8:
            add("h1", self.words(2, 10))
        for _ in range(rng.choice([1, 2, 4, 8, 15])):
            kind = rng.random()
            if kind < 0.06:
                add("h2", self.words(1, 6))
            elif kind < 0.12:
                parts.append("<ul data-main>")
                for _ in range(rng.randint(2, 5)):
                    add("li", self.words(2, 20))
                parts.append("</ul>")
            elif kind < 0.16:
                add("blockquote", self.words(5, 40))
            else:
                add("p", self.words(*rng.choice([(1, 5), (5, 40), (30, 150)])))
            if rng.random() < 0.04:
                parts.append(self.side(rng.choice(["ad", "share", "form"])))
        tag = rng.choice(["article", "article", "main", "div", "div", "section"])
        names = MAIN_CLASSES if tag in ("div", "section") or rng.random() < 0.3 else []
        return self.element(tag, names, "".join(parts), 0.9), texts

    def page(self) -> tuple[str, str]:
        """The page and its main text."""
        rng = self.rng
        main, texts = self.main()
        before = [self.side(k) for k in ("header", "nav", "notice", "ad", "form") if rng.random() < 0.5]
        after = [self.side(k) for k in ("share", "comments", "aside", "ad", "form", "notice", "footer") if rng.random() < 0.5]
        aside = self.side("aside") if rng.random() < 0.3 else ""
        middle = main + aside if rng.random() < 0.7 else aside + main
        for _ in range(rng.randint(0, 3)):
            middle = self.element("div", ["container", "wrapper", "row", "layout", "site"], middle)
        body = "".join(before) + middle + "".join(after)
        head = f"<head><title>{self.words(2, 8)}</title><style>p{{margin:0}}</style><script>var a='<p>';</script></head>"
        end = "</body></html>" if rng.random() < 0.9 else ""
        return f"<!DOCTYPE html><html>{head}<body>{body}{end}", "\n".join(texts)

    def bare_page(self) -> tuple[str, str]:
        """A page without layout: text and paragraphs straight in the body, which may have no tags of its own."""
        rng, parts, texts = self.rng, [], []
        for i in range(rng.choice([1, 1, 2, 3, 8])):
            texts.append(self.words(*rng.choice([(1, 4), (3, 30), (30, 150)])))
            loose = rng.random() < 0.4 and (i == 0 or not parts[-1].startswith("loose"))
            parts.append("loose" + texts[-1] if loose else f"<p data-main>{texts[-1]}</p>")
        if rng.random() < 0.3:
            parts.append(self.side(rng.choice(["nav", "footer", "comments", "ad"])))
        start = rng.choice(["", "<html><head><title>a</title>", "<html><body data-main>", "<head><title>a</title></head><body data-main>"])
        return start + "".join(part.removeprefix("loose") for part in parts), "\n".join(texts)
