"""Labelled training pages: layouts in common styles, filled with invented words.

``data-main`` marks what is main text (1) and what is not (0).
"""

from __future__ import annotations

import random

MAIN = ["<article {m}>{t}</article>", "<main {m}>{t}</main>", '<div class="post-content" {m}>{t}</div>', '<div id="content" {m}>{t}</div>', "<main><article {m}>{t}</article></main>",
        '<section class="story-body" {m}>{t}</section>', '<div class="wrap"><div class="entry" {m}>{t}</div></div>', "<div {m}>{t}</div>", "<table><tr><td {m}>{t}</td></tr></table>",
        "<article {m}>{t}</article>", "<main {m}>{t}</main>", '<div class="layout with-sidebar"><article class="x1" {m}>{t}</article></div>', '<div class="row"><div class="col-8" {m}>{t}</div></div>', "<div {m}>{t}</div>"]
MENU = ["<nav {b}><ul>{l}</ul></nav>", '<div class="menu" {b}><ul>{l}</ul></div>', '<header {b}><a href="/">{w}</a><ul>{l}</ul></header>', '<ul class="breadcrumbs" {b}>{l}</ul>', "<header {b}><p>{s}</p></header>",
        '<div {b}><a href="/">{w}</a> <a href="/n">{w}</a></div>', "<header {b}><h1>{w}</h1></header>", '<div class="main-nav" {b}>{l}</div>', '<div id="site-header" {b}>{w}</div>']
ASIDE = ["<aside {b}><h3>{w}</h3><ul>{l}</ul></aside>", '<div class="sidebar" {b}><p>{s}</p><ul>{l}</ul></div>', "<aside {b}><p>{s}</p></aside>", '<div class="related-posts" {b}>{l}</div>',
         '<div class="content-widget" {b}><h3>{w} {w}</h3><ul>{l}</ul></div>', '<div class="related"><article {b}><h3>{w}</h3><p>{s}</p></article></div>', "<aside {b}>{w} {w}</aside>"]
ADVERT = ['<div class="ad" {b}>{s}</div>', '<div class="advert-box" {b}><p>{s}</p></div>', '<section class="sponsored" {b}><a href="/x">{s}</a></section>', '<div id="promo" {b}><p>{s} {s}</p></div>']
NOTICE = ['<div class="cookie-notice" {b}><p>{s}</p></div>', '<div role="alert" class="notice" {b}>{s}</div>', '<div class="newsletter" {b}><form><label>{s}</label></form></div>', "<form {b}><p>{s}</p><label>{w}</label></form>"]
TALK = ['<section class="comments" {b}><h2>{w}</h2><div class="comment"><p>{s} {s}</p></div><div class="comment"><p>{s}</p></div></section>', '<div id="comments" {b}><ol><li><p>{s}</p></li><li><p>{s} {s}</p></li></ol></div>',
        '<div class="article-comments" {b}><div><p>{s}</p></div><div><p>{s} {s}</p></div></div>']
FOOTER = ["<footer {b}>&copy; {w} {s}</footer>", '<div class="footer" {b}><p>{s}</p>{l}</div>', "<footer {b}><p>{s}</p><ul>{l}</ul></footer>", "<div {b}>Copyright {w}</div>", "<p {b}>&copy; {w} {w}</p>", "<footer {b}>{w}</footer>"]
TEXT = ["<p>{s} {s} {s}</p>", "<p>{s}</p>", "<p><b>{s}<br><p>{s} {s}</p>", "<h2>{w} {w}</h2><p>{s} {s}</p>", "<ul><li>{s}</li><li>{s}</li></ul>", "<blockquote>{s}</blockquote>", '<p>{s} <a href="/y">{w} {w}</a> {s}</p>', "<pre>{w} {w}</pre>", "<div>{s} {s}</div>", "<figure><figcaption>{s}</figcaption></figure>", "<p>{w}.</p>",
        "<table><tr><th>{w}</th><th>{w} {w}</th></tr><tr><td>{w}</td><td>{w}</td></tr></table>", "{s} {s}", '<div class="article-header"><h2>{w} {w}</h2></div><p>{s}</p>']


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    """``count`` pages, each a random choice of parts in the usual order."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "lo", "ner", "ti", "sha", "ru", "em", "qui", "ost"]) for _ in range(rng.randint(1, 4)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(2, 30))).capitalize() + rng.choice([".", ".", ".", "!", "?", ""])

    def fill(part: str) -> str:
        part = part.replace("{m}", 'data-main="1"').replace("{b}", 'data-main="0"')
        for mark, make in (("{l}", lambda: "".join(f'<li><a href="/{i}">{word()}</a></li>' for i in range(rng.randint(2, 7)))), ("{s}", sentence), ("{w}", word)):
            while mark in part:
                part = part.replace(mark, make(), 1)
        return part

    maybe = lambda parts, chance: fill(rng.choice(parts)) if rng.random() < chance else ""
    pages = []
    for _ in range(count):
        title = fill(rng.choice(["<h1>{w} {w} {w}</h1>", "<header><h1>{w} {w}</h1></header>", "<h1>{s}</h1>", ""]))
        text = title + "".join(fill(rng.choice(TEXT)) for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 12])))
        text += maybe(ADVERT + NOTICE + TALK, 0.25)
        if rng.random() < 0.12:
            # No element of its own holds the text, so all of the body that is not marked otherwise is main text.
            around = [maybe(MENU, 0.5), text, maybe(FOOTER, 0.5)]
            pages.append(f'<html><body data-main="1">{"".join(around)}</body></html>')
            continue
        main = fill(rng.choice(MAIN).replace("{t}", "\0")).replace("\0", text)
        parts = [maybe(MENU, 0.9), maybe(NOTICE, 0.3), maybe(ADVERT, 0.5), main, maybe(ADVERT, 0.2), maybe(ASIDE, 0.4), maybe(TALK, 0.3), maybe(FOOTER, 0.9)]
        pages.append(f'<html><body data-main="0">{"".join(parts)}</body></html>')
    return pages
