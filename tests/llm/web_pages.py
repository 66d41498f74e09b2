"""Test pages in varied layouts, with article text. All sites, names and comments are synthetic."""

from __future__ import annotations

from html import escape
from random import Random

from tests.llm.corpora import prose

LAYOUTS = {
    "semantic": """<header><h1>Daily Drop</h1><p>{blurb}</p></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1></header>{opening}<aside>{advert}</aside>{rest}
        <footer>{blurb}</footer></article><section id="comments">{comments}</section></main>
        <aside><p>{about}</p>{menu}</aside><footer><p>{about}</p></footer>""",
    "named": """<div class="cookieBanner"><p>{about}</p></div><div id="header">{blurb}{menu}</div>
        <div class="page has-sidebar"><div class="post"><h2>{title}</h2><div class="entry-content">
        {opening}<div class="ad-slot"><p>{advert}</p></div>{rest}</div></div>
        <div class="comment-list">{comments}</div><div id="sidebar"><p>{about}</p></div></div>
        <div class="site-footer">{blurb}</div>""",
    "unnamed": """<div class="x1">{menu}</div><div class="x2"><p>We use cookies. {blurb}</p></div>
        <div class="x3"><div class="x4"><h1>{title}</h1>{opening}{rest}</div>
        <div class="x5">{comments}</div></div><div class="x6"><h3>Bo</h3>{menu}<p>{advert}</p></div>
        <div class="x7">&copy; Daily Drop. {blurb}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td width=150>{menu}<p>{advert}
        <td><h1>{title}</h1>{opening}{rest}<tr><td>All rights reserved. {blurb}</table>""",
    "one form": """<form id="all"><div class="top-menu">{menu}</div><div class="layout-sidebar">
        <div id="story"><h1>{title}</h1>{opening}{rest}</div><div class="side">{about}</div></div>
        <input name="q"><button>Go</button><select><option>One</select></form>""",
    "sections": """<div role="navigation">{menu}</div><div role="main"><h1>{title}</h1>
        <section>{opening}</section><form><p>{advert}</p><input></form><section>{rest}</section>
        <div><h3>3 Comments</h3>{comments}</div></div><div role="contentinfo">{about}</div>""",
    "boxed": """<div>{menu}</div><div><div><h1>{title}</h1></div><div><div class=q>{opening}</div>
        <div>{menu}</div><div class=q>{rest}</div></div></div>
        <div><div>{blurb}</div>{menu}</div>""",
    "plain boxes": """<div><p>{about}</p></div><div>{menu}</div><div><div><h1>{title}</h1>{opening}
        {rest}</div><div><p>{about}</p><p>{advert}</p><p>{about}</p></div></div>
        <div>{blurb}</div>""",
    "comments as articles": """<nav>{menu}</nav><main><article><h1>{title}</h1>{opening}{rest}
        </article><section><h3>Ren</h3><article><p>{about}</p></article><article><b>Bo</b>
        <p>{advert}</p></article></section><div>{comments}</div></main>""",
    "generated names": """<div class="e0f1"><h1>Daily Drop</h1>{menu}</div>
        <div class="b77c">{advert}</div>
        <div class="c3ad91"><h1>{title}</h1><div class="ad4412">{opening}{rest}</div></div>
        <div class="f9"><div class="d2"><p>{about}</p></div><div class="d2"><p>{about}</p></div>
        </div>""",
    "bare": """{menu}<h1>{title}</h1>{opening}{rest}<hr><small>&copy; 2020 Daily Drop</small>""",
}


def web_page(layout: str, seed: int, template: str | None = None) -> tuple[str, str]:
    """Return a page's HTML and article text. Low seeds give short articles and long comments."""
    rng = Random(f"{layout} {seed}")

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            prose(rng.getrandbits(32), rng.randint(min_words, max_words)).split()
        )

    def render_paragraph(words: list[str]) -> str:
        index = rng.randrange(len(words))
        markup = rng.choice(
            ["<em>{}</em>", "{}<br>", "{}<!-- <p>no -->", '<a href="/?a>b">{}</a>']
        )
        words[index] = markup.format(words[index]) if len(words) > 8 else words[index]
        return "<p>" + "\n ".join(words) + rng.choice(["</p>", "</p>", "</P >"])

    title = random_text(3, 7).rstrip(".")
    texts = [
        random_text(30, 60),
        *(random_text(1, 60) for _ in range(1 + seed % 8)),
        f"1 < 2 & {random_text(1, 30)}",
    ]
    paragraphs = [render_paragraph(escape(text).split()) for text in texts]
    comment = "<div><div><b>{}</b></div><p>{}</p><a href=#r>Reply</a></div>"
    body = (template or LAYOUTS[layout]).format(
        title=title,
        opening="".join(paragraphs[:2]),
        rest="".join(paragraphs[2:]),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}/>{random_text(1, 3)}</a>" for n in range(6))
        + "</ul>",
        comments="".join(
            comment.format(random_text(1, 2), random_text(10, 60)) for _ in range(5)
        ),
        blurb=random_text(4, 12),
        advert=random_text(10, 30),
        about=random_text(30, 70),
    )
    head = f"<title>{title} | Daily Drop</title><script>w('<p>no</p>')</script>"
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}", " ".join(
        [title, *texts]
    )
