"""Labelled page layouts to train the main-text extractor.

The layouts are made up. ``*n`` stands for a block of ``n`` words of main text and
``-n`` for one of ``n`` words around it; the words are filled in at random.
"""

from __future__ import annotations

import re

import numpy as np

LAYOUTS = (
    '<header><a href="/">-2</a></header><nav><ul><li><a href="#">-1</a></li><li><a href="#">-2</a></li></ul></nav><article><h1>*7</h1><p>*45</p><p>*30</p><p>*4</p></article><footer>-12</footer>',
    '<nav><ul><li><a href="#">-1</a></li><li><a href="#">-1</a></li></ul></nav><div class="ad">-9</div><article><h1>*5</h1><p>*2</p><p>*60</p><p>*1</p><p>*25</p></article><footer>-8</footer>',
    '<div id="header"><h1>-3</h1><p>-8</p></div><div id="menu"><a href="#">-3</a></div><div id="content"><h2>*6</h2><p>*50</p><blockquote>*20</blockquote><p>*35</p></div><div id="footer"><p>-14</p></div>',
    '<div class="cookie-notice"><p>-18</p><button>-2</button></div><main><h1>*8</h1><p>*28</p><h2>*3</h2><p>*40</p><ul><li>*6</li><li>*9</li></ul></main><aside><h3>-2</h3><p>-16</p></aside><footer><p>-10</p></footer>',
    '<header><h1>-2</h1></header><div class="sidebar"><h4>-2</h4><ul><li><a href="#">-5</a></li><li><a href="#">-6</a></li></ul></div><div class="post entry"><h2>*6</h2><p>*33</p><p>*41</p></div><div class="comments"><h3>-2</h3><p>-22</p><p>-35</p></div>',
    '<article><header><h1>*6</h1></header><p>*38</p><div class="advert"><p>-12</p></div><p>*44</p><p>*12</p></article><section id="comments"><div class="comment"><p>-30</p></div><div class="comment"><p>-12</p></div></section><footer>-9</footer>',
    '<div class="banner">-7</div><div class="article-body"><p>*20</p><p>*55</p><table><tr><td>*3</td><td>*4</td></tr></table><p>*18</p></div><form><label>-3</label><p>-9</p><button>-1</button></form><div class="footer">-12</div>',
    '<nav class="breadcrumb"><a href="#">-1</a></nav><section class="story"><h1>*9</h1><p>*26</p><figure><figcaption>*8</figcaption></figure><p>*52</p></section><div class="related"><h3>-3</h3><p><a href="#">-8</a></p><p><a href="#">-7</a></p></div><footer><p>-15</p></footer>',
    '<div class="newsletter popup"><p>-14</p></div><div id="main"><h1>*5</h1><div>*48</div><div>*31</div><pre>*15</pre></div><div class="share social"><a href="#">-2</a></div><div class="copyright">-8</div>',
    '<div class="alert notice">-13</div><article><p>*16</p><p>*36</p></article><aside class="promo"><p>-20</p></aside><article><h2>*4</h2><p>*42</p></article><div class="reviews comments-list"><p>-28</p></div><footer><ul><li>-3</li><li>-4</li></ul></footer>',
    '<header><p>-6</p></header><article><h1>*4</h1><p>*10</p></article><footer>-25</footer>',
    '<div class="ad sponsored"><p>-30</p></div><article><h1>*3</h1><p>*1</p><p>*3</p></article><footer>-6</footer>',
    '<h1>*5</h1><p>*40</p><p>*33</p><p>*27</p>',
    '<p>*40</p>',
    '<p>*9</p><p>*6</p>',
    '<div>*30</div><div>*25</div><div>*8</div>',
    '<br>*60',
    '<table class="nav"><tr><td><a href="#">-2</a></td></tr></table><p>*44</p><p>*21</p><p>*50</p><address>-7</address>',
)

_SOUNDS = ("ba", "de", "lo", "mi", "ran", "sel", "tu", "ver", "no", "pa", "ki", "shon")


def labelled_pages(copies: int = 6, seed: int = 5) -> list[tuple[str, list[bool]]]:
    """Pages with the label of each text block in order; each layout is filled in ``copies`` times."""
    r = np.random.default_rng(seed)

    def words(m: re.Match) -> str:
        n = max(1, int(int(m[2]) * r.uniform(0.5, 1.6)))
        text = " ".join("".join(r.choice(_SOUNDS, r.integers(1, 4))) for _ in range(n)).capitalize()
        return f">{text}{'.' if n > 7 else ''}"

    return [(f"<html><head><title>x</title></head><body>{re.sub(r'>([*-])([0-9]+)', words, page)}</body></html>",
             [m == "*" for m in re.findall(r">([*-])[0-9]+", page)]) for _ in range(copies) for page in LAYOUTS]
