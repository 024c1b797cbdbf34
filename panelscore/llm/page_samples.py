"""Made-up web pages with labelled blocks, to train main-text extraction on.

The pages are put together from common layouts: semantic or plain containers, menus, banners,
adverts, forms, side columns and reader comments around or inside an article. Every block of the
article starts with ``MARK``; the words mean nothing.
"""

from __future__ import annotations

import random

MARK = "\x01"
_SYLLABLES = "ba de ki lo mu na pe ri so tu va we zi cha dro fle gra pli sto tre".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _links(rng: random.Random, wrap: str) -> str:
    return "".join(wrap.format(f'<a href="/{k}">{_words(rng, 1, 3)}</a>') for k in range(rng.randint(3, 8)))


def _container(rng: random.Random, tag_names: str, class_names: str, inside: str) -> str:
    tag, name = rng.choice(tag_names.split()), rng.choice(class_names.split())
    return f'<{tag} {rng.choice(("class", "id"))}="{name}">{inside}</{tag}>'


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{MARK}{_words(rng, 3, 12)}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 10)):
        text = MARK + _words(rng, 1, 90) + rng.choice((".", ".", "", ":"))
        kind = rng.random()
        if kind < 0.7:
            parts.append(f"<p>{text}</p>")
        elif kind < 0.76:
            parts.append(f'<p>{text} <a href="/x">{_words(rng, 1, 4)}</a>')
        elif kind < 0.82:
            parts.append(f"<h2>{MARK}{_words(rng, 2, 8)}</h2>")
        elif kind < 0.88:
            parts.append("<ul>" + "".join(f"<li>{MARK}{_words(rng, 2, 15)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote><p>{text}</p></blockquote>")
        elif kind < 0.96:
            parts.append(_container(rng, "div aside", "ad advert advertisement sponsored promo related share", _words(rng, 2, 25)))
        else:
            parts.append(f"<table><tr><td>{MARK}{_words(rng, 1, 5)}</td><td>{MARK}{_words(rng, 1, 5)}</td></tr></table>")
    return "".join(parts)


def _comments(rng: random.Random) -> str:
    posts = "".join(f'<div class="comment"><p>{_words(rng, 3, 60)}.</p></div>' for _ in range(rng.randint(1, 5)))
    return _container(rng, "section div", "comments comment-list discussion responses", f"<h3>{_words(rng, 1, 2)}</h3>{posts}")


def sample_page(rng: random.Random) -> str:
    """One labelled page."""
    inside = _article(rng)
    if rng.random() < 0.2:
        inside += _comments(rng)
    article = rng.choice(
        (
            f"<article>{inside}</article>",
            f"<article>{inside}</article>",
            f"<main><article>{inside}</article></main>",
            f"<main>{inside}</main>",
            _container(rng, "div section td", "content article post entry story main body-text post-content entry-content", inside),
            f"<div>{inside}</div>",
        )
    )
    before = [
        f"<nav><ul>{_links(rng, '<li>{}</li>')}</ul></nav>",
        _container(rng, "div ul", "menu nav navigation navbar breadcrumb", _links(rng, "<li>{}</li>")),
        f"<header><h2>{_words(rng, 1, 5)}</h2><p>{_words(rng, 2, 12)}</p></header>",
        _container(rng, "div", "header masthead banner top", _words(rng, 1, 12)),
        _container(rng, "div", "ad ads advert advertisement sponsor promo", _words(rng, 3, 40) + "."),
        _container(rng, "div section", "cookie notice consent cookie-banner alert", f"<p>{_words(rng, 5, 40)}.</p><button>{_words(rng, 1, 2)}</button>"),
    ]
    after = [
        f"<footer>&copy; {_words(rng, 1, 30)}.</footer>",
        _container(rng, "div", "footer copyright legal", f"<p>&copy; {_words(rng, 2, 30)}</p>"),
        f"<aside><h3>{_words(rng, 1, 4)}</h3><p>{_words(rng, 3, 40)}.</p></aside>",
        _container(rng, "div", "sidebar side widget related recommended", f"<p>{_words(rng, 3, 40)}.</p>{_links(rng, '<p>{}</p>')}"),
        f"<form><label>{_words(rng, 1, 4)}</label><p>{_words(rng, 2, 20)}</p></form>",
        _container(rng, "div", "newsletter subscribe signup login search", f"<p>{_words(rng, 3, 25)}.</p>"),
        _comments(rng),
    ]
    chosen = rng.sample(before, rng.randint(1, 4)), rng.sample(after, rng.randint(1, 5))
    return "<html><body>" + "".join(chosen[0]) + article + "".join(chosen[1]) + "</body></html>"


def sample_pages(count: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    return [sample_page(rng) for _ in range(count)]
