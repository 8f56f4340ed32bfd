"""Web pages made up from templates, whose main text is known, to train the extraction on."""

from __future__ import annotations

import random

#: Ways to open the element around each part of a page: by its name, by class or id, or not at all telling.
FRAMES = {
    "main": ["article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'section class="story"', 'div class="entry"', "div", "section"],
    "menu": ["nav", 'div class="menu"', 'div id="navigation"', 'ul class="nav"', 'div class="breadcrumbs"', "div"],
    "header": ["header", 'div class="header"', 'div id="masthead"', 'div class="topbar"'],
    "footer": ["footer", 'div class="footer"', 'div id="footer"', 'p class="copyright"'],
    "side": ["aside", 'div class="sidebar"', 'div class="widget"', 'div class="related"', 'section class="trending"'],
    "advert": ['div class="ad"', 'div class="advert"', 'div class="ads-box"', 'section class="sponsored"', 'div id="banner"', 'p class="promo"'],
    "notice": ['div class="cookie-notice"', 'div class="alert"', 'div role="dialog"', 'div id="consent"', 'p class="notice"', 'div class="popup"'],
    "form": ["form", 'form class="newsletter"', 'form id="login"', 'div class="subscribe"', 'div class="search"'],
    "comment": ['section class="comments"', 'div id="comments"', 'ol class="commentlist"', 'div class="discussion"', 'div class="replies"'],
}


def sample_page(rng: random.Random) -> tuple[str, list[str]]:
    """A page and the blocks of its main text. Words that begin with ``m`` mark the main text.

    The other parts come before and after it, and now and then adverts stand within it. All
    but menus hold sentences too, so that what a part is called counts beside its looks.
    """

    def sentence(mark: str, words: int) -> str:
        made = [mark + "".join(rng.choices("aeinorst", k=rng.randint(1, 8))) for _ in range(words)]
        return " ".join(made).capitalize() + rng.choice(".......!?:") if rng.random() < 0.9 else " ".join(made)

    def prose(mark: str, sentences: int) -> str:
        return " ".join(sentence(mark, rng.randint(1, 25)) for _ in range(sentences))

    def framed(part: str, inside: str) -> str:
        opening = rng.choice(FRAMES[part])
        return f"<{opening}>{inside}</{opening.split()[0]}>"

    def other(part: str) -> str:
        if part == "menu" or part == "side" and rng.random() < 0.6:
            return framed(part, "<ul>" + "".join(f'<li><a href="#">{sentence("b", rng.randint(1, 5))}</a></li>' for _ in range(rng.randint(2, 12))) + "</ul>")
        if part == "form":
            return framed(part, f"<label>{sentence('b', 3)}</label><input><button>{sentence('b', 2)}</button><p>{prose('b', rng.randint(0, 2))}</p>")
        if part == "comment":
            return framed(part, "".join(rng.choice(["<p>%s</p>", "<div><b>bob</b><p>%s</p></div>", "<li>%s</li>"]) % prose("b", rng.randint(1, 5)) for _ in range(rng.randint(1, 6))))
        text = prose("b", rng.randint(1, 4))
        return framed(part, rng.choice(["%s", "<p>%s</p>", "<h3>bee</h3><p>%s</p>", "&copy; b.example %s"]) % text)

    blocks, inside = [], []

    def main(frame: str, text: str) -> None:
        blocks.append(text)
        inside.append(frame % text)

    if rng.random() < 0.8:
        heading = rng.choice(["<h1>%s</h1>", "<h2>%s</h2>", '<h1 class="title">%s</h1>', "<header><h1>%s</h1></header>"])
        main(heading, sentence("m", rng.randint(1, 12)))
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13, 30])):
        kind = rng.random()
        if kind < 0.75:
            main(rng.choice(["<p>%s</p>", "<p>%s</p>", "<p>%s", "<p><b>%s<br>", "<div>%s</div>", "<p>%s</p>"]), prose("m", rng.randint(1, 8)))
        elif kind < 0.85:
            main(rng.choice(["<h2>%s</h2>", "<blockquote>%s</blockquote>", "<pre>%s</pre>"]), sentence("m", rng.randint(1, 9)))
        elif kind < 0.95:
            for _ in range(rng.randint(1, 5)):
                main("<ul><li>%s</li></ul>", sentence("m", rng.randint(1, 12)))
        else:
            inside.append(other(rng.choice(["advert", "side", "form", "notice"])))
    before = [part for part in ("notice", "header", "menu", "advert", "form", "side") if rng.random() < 0.45]
    after = [part for part in ("advert", "side", "comment", "form", "menu", "notice", "footer") if rng.random() < 0.45]
    parts = [*map(other, before), framed("main", "".join(inside)), *map(other, after)]
    page = "".join(parts)
    if rng.random() < 0.4:
        page = f'<div class="{rng.choice(["wrapper", "page", "container", "x1"])}">{page}</div>'
    return f"<html><head><title>b</title></head><body>{page}</body></html>", blocks
