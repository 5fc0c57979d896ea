"""Labelled web pages to learn from: made-up text in the layouts and with the names that sites commonly use."""

from __future__ import annotations

import random

# Elements and names (of classes and ids) of the parts of a page that are not its main text.
PARTS = {
    "menu": ("nav ul", "menu nav navigation navbar breadcrumb breadcrumbs tabs toc pagination pager links skip"),
    "header": ("header", "header masthead banner logo branding topbar"),
    "footer": ("footer", "footer copyright legal imprint colophon bottom"),
    "side": ("aside", "sidebar aside widget related recommended popular trending teaser archive tags promo see also"),
    "notice": ("dialog div", "notice notification cookie cookies consent gdpr privacy alert message popup modal overlay paywall disclaimer warning"),
    "advert": ("ins div", "ad ads advert adverts advertisement advertising sponsor sponsored promotion commercial adsense"),
    "form": ("form", "form search login signup register subscribe subscription newsletter contact poll survey"),
    "comments": ("section div", "comment comments reader readers reply replies response responses discussion disqus forum feedback"),
    "share": ("div", "share social sharing follow rating likes author byline"),
}
MAIN = ("article main div section td", "article content post entry story main text body news blog detail prose")
NEUTRAL = "box wrap wrapper container inner block list item area site page top left right row col section".split()
SYLLABLES = "ba de fi go lu ma ne po ra si ta ve wo xi ya zu an er in ou st ch é ü".split()


def words(rng: random.Random, most: int) -> str:
    """One to ``most`` made-up words, short texts as likely as long ones."""
    n = int(most ** rng.random())
    text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)).capitalize()
    return text + rng.choice(["", ".", ".", ".", "!", " &amp; co.", "?"])


def element(rng: random.Random, kind: tuple[str, str], inside: str, label: str) -> str:
    """``inside`` in an element of a kind, known by its tag, by its name or by both."""
    tag, name = rng.choice(kind[0].split()), rng.choice(kind[1].split())
    extra = rng.choice(["", "", "-" + rng.choice(NEUTRAL), " " + rng.choice(NEUTRAL)])
    named = f' {rng.choice(["class", "class", "id"])}="{name}{extra}"'
    if rng.random() < 0.5:
        tag = "div" if tag != "td" else tag
    elif tag not in ("div", "section", "td", "ul") and rng.random() < 0.6:
        named = ""
    html = f'<{tag}{named} data-main="{label}">{inside}</{tag}>'
    return f"<table><tr>{html}</tr></table>" if tag == "td" else html


def part(rng: random.Random, name: str) -> str:
    """A menu, header, advert or the like."""
    if name in ("menu", "share") or (name in ("footer", "side", "header") and rng.random() < 0.5):
        inside = "".join(f'<li><a href="/">{words(rng, 5)}</a></li>' for _ in range(rng.randint(1, 8)))
        inside = inside if rng.random() < 0.3 else f"<ul>{inside}</ul>"
    elif name == "form":
        inside = f"<label>{words(rng, 8)}</label><input name=q><button>{words(rng, 3)}</button><p>{words(rng, 30)}</p>"
    elif name == "comments":
        inside = f"<h3>{words(rng, 4)}</h3>" + "".join(
            rng.choice(["<div><b>{}</b><p>{}</p></div>", '<article class="comment">{}<p>{}</p></article>', "<li>{}<p>{}</p></li>", "<b>{}</b><p>{}</p>"])
            .format(words(rng, 2), words(rng, 80)) for _ in range(rng.randint(1, 5)))
    else:
        inside = rng.choice(["", "&copy; "] if name == "footer" else [""]) + words(rng, 40)
        title = rng.choice(["h1", "h1", "h2"] if name == "header" else ["h2", "h3", "h4"])
        inside = inside if rng.random() < 0.4 else f"<{title}>{words(rng, 6)}</{title}><p>{inside}</p>"
        inside += f"<p>{words(rng, 100)}</p>" if rng.random() < 0.3 else ""
    return element(rng, PARTS[name], inside, "no")


def main_text(rng: random.Random) -> str:
    """An article: a title, then paragraphs, headings, lists, quotes and tables, with foreign parts between some."""
    title = f"<h1>{words(rng, 12)}</h1>"
    items = [rng.choice([title, title, f"<header>{title}</header>", ""])]
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.72:
            items.append(f"<p>{words(rng, 150)}</p>")
        elif kind < 0.8:
            items.append(f"<h2>{words(rng, 8)}</h2>")
        elif kind < 0.86:
            items.append("<ul>" + "".join(f"<li>{words(rng, 25)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
        elif kind < 0.9:
            items.append(rng.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>"])
                         .format(words(rng, 40)))
        elif kind < 0.92:
            items.append(f"<table><tr><td>{words(rng, 3)}<td>{words(rng, 6)}</tr></table>")
        else:
            items.append(part(rng, rng.choice(["advert", "notice", "side", "share", "form"])))
    if rng.random() < 0.4:
        items.append(part(rng, rng.choice(["comments", "comments", "footer", "menu", "side"])))
    return "".join(items)


def labelled_pages(n: int = 700, seed: int = 1) -> list[str]:
    """``n`` pages whose elements are marked as main text or not; the same for equal arguments."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        before = [part(rng, p) for p in ("header", "menu", "notice", "advert", "form", "side", "share") if rng.random() < 0.4]
        after = [part(rng, p) for p in ("share", "advert", "side", "comments", "form", "notice", "menu", "footer") if rng.random() < 0.4]
        rng.shuffle(before)
        text = main_text(rng)
        shape = rng.random()
        if shape < 0.9:
            text = element(rng, MAIN, text, "yes")
            if not text.startswith(("<article", "<main")):  # elsewhere, a header is that of the page
                text = text.replace("<header><h1>", "<h1>").replace("</h1></header>", "</h1>")
        elif shape < 0.95:
            text = f'<div data-main="yes">{text}</div>'.replace("<header><h1>", "<h1>").replace("</h1></header>", "</h1>")
        else:
            text = ""
        body = "".join([*before, text, *after])
        pages.append(f"<html><body>{body if rng.random() < 0.7 else f'<div class={rng.choice(NEUTRAL)}>{body}</div>'}</body></html>")
    return pages
