"""Made-up page layouts with known main text, to train the page classifier on.

Real pages carry no labels.  These layouts vary what tells main text from the rest: tags,
class names, order, nesting, text lengths and links.  The words themselves are filler.
Elements that hold main text are marked with the attribute ``data-main``.
"""

from __future__ import annotations

import random

# Class and id words by the role of the element that usually carries them.
ROLE_WORDS = {
    "main": "article content main post entry story body text".split(),
    "menu": "nav menu navbar breadcrumb topbar links tabs".split(),
    "header": "header masthead banner branding logo".split(),
    "footer": "footer copyright legal colophon imprint".split(),
    "side": "sidebar aside related widget rail recommended popular".split(),
    "notice": "cookie consent notice alert gdpr popup modal newsletter subscribe".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo".split(),
    "form": "form search login signup".split(),
    "comments": "comments comment replies reply disqus discussion respond".split(),
}
ROLE_TAGS = {"main": ["article", "main", "section", "div"], "menu": ["nav", "div", "ul"], "header": ["header", "div"],
             "footer": ["footer", "div"], "side": ["aside", "div"], "notice": ["div", "section"],
             "advert": ["div", "aside"], "form": ["form"], "comments": ["section", "div"]}


def _text(rng: random.Random, most: int) -> str:
    count = max(1, int(most ** rng.random()))
    return " ".join("w" * rng.randint(2, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(count)) + "."


def _links(rng: random.Random, tag: str = "li") -> str:
    items = "".join(f'<{tag}><a href="#">{_text(rng, 4)}</a></{tag}>' for _ in range(rng.randint(2, 9)))
    return f"<ul>{items}</ul>" if tag == "li" else items


def _other(rng: random.Random, role: str) -> str:
    if role in ("menu", "side") and rng.random() < 0.8:
        body = (f"<h3>{_text(rng, 4)}</h3>" if role == "side" else "") + _links(rng, rng.choice(["li", "li", "span"]))
    elif role == "comments":
        body = f"<h3>{_text(rng, 3)}</h3>" + "".join(
            f'<div class="{rng.choice(["comment", "reply", "item"])}"><p>{_text(rng, 60)}</p></div>'
            for _ in range(rng.randint(1, 6)))
    elif role == "form":
        body = f"<label>{_text(rng, 4)}</label><input><p>{_text(rng, 8)}</p>"
    else:
        body = _text(rng, 25) if rng.random() < 0.5 else f"<p>{_text(rng, 25)}</p>"
    tag = rng.choice(ROLE_TAGS[role])
    named = tag in ("div", "section", "ul") or rng.random() < 0.4
    return f"<{tag}" + (f' class="{rng.choice(ROLE_WORDS[role])}"' if named else "") + f">{body}</{tag}>"


def _main(rng: random.Random) -> str:
    parts = [f"<h1 data-main>{_text(rng, 12)}</h1>"] * (rng.random() < 0.8)
    for _ in range(max(1, int(16 ** rng.random()))):
        kind = rng.random()
        if kind < 0.8:
            parts.append(f"<p data-main>{_text(rng, 150)}")
        elif kind < 0.86:
            parts.append(f"<h2 data-main>{_text(rng, 6)}</h2>")
        elif kind < 0.92:
            parts.append("<ul data-main>" + f"<li data-main>{_text(rng, 20)}" * rng.randint(2, 5) + "</ul>")
        elif kind < 0.95:
            parts.append(f"<blockquote data-main><p data-main>{_text(rng, 60)}</p></blockquote>")
        elif kind < 0.97:
            parts.append(f"<table data-main><tr data-main><td data-main>{_text(rng, 8)}<td data-main>{_text(rng, 8)}</table>")
        else:
            parts.append(_other(rng, rng.choice(["advert", "side", "form", "notice"])))
    tag = rng.choice(ROLE_TAGS["main"])
    named = tag == "div" or rng.random() < 0.4
    return f"<{tag} data-main" + (f' id="{rng.choice(ROLE_WORDS["main"])}"' if named else "") + f">{''.join(parts)}</{tag}>"


def layout(seed: int) -> str:
    """One page; the same seed gives the same page."""
    rng = random.Random(seed)
    before = [_other(rng, r) for r in ("notice", "header", "menu", "advert", "side") if rng.random() < 0.5]
    after = [_other(rng, r) for r in ("side", "advert", "comments", "form", "notice", "footer") if rng.random() < 0.5]
    main = _main(rng)
    if rng.random() < 0.4:  # a wrapper around the main text and some of what stands beside it
        main = f'<div data-main class="{rng.choice(["wrapper", "container", "page", "row"])}">{main}{"".join(after[:1])}</div>'
        after = after[1:]
    return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>"
