"""The cut between content and boilerplate, and pages that lie in a form."""

import random
from itertools import product

from clicktrail.llm.html_text import main_text, minimum_cut

LONG = "<p>" + "This made-up sentence is long enough to count as a part of an article. " * 3 + "</p>"


def cost(sides, scores, edges):
    """What a labelling cuts: scores on the wrong side, and edges between sides."""
    wrong = sum(abs(s) for s, side in zip(scores, sides) if s and side != (s > 0))
    return wrong + sum(c for a, b, c in edges if sides[a] != sides[b])


def test_no_labelling_is_cheaper_than_the_cut():
    draw = random.Random(2)
    for _ in range(300):
        n = draw.randint(1, 9)
        scores = [draw.choice([0, 1, -1]) * draw.random() * 3 for _ in range(n)]
        edges = [(a, b, draw.random() * 2) for a in range(n) for b in range(a) if draw.random() < 0.5]
        best = min(cost(sides, scores, edges) for sides in product([False, True], repeat=n))
        assert abs(cost(minimum_cut(scores, edges), scores, edges) - best) < 1e-6


def test_a_form_around_the_page_is_layout():
    page = f'<body><form action="/"><input type="hidden"><div class="menu"><a>Home</a></div>{LONG * 3}</form></body>'
    assert main_text(page).count("This made-up") == 9 and "Home" not in main_text(page)


def test_other_forms_are_no_content():
    form = f"<form>{LONG}<input></form>"
    for page in (f"<body>{LONG * 3}{form}</body>", f"<article>{LONG * 2}{form}</article>", f"<form><main>{LONG * 2}</main></form>"):
        assert main_text(page).count("This made-up") == 3 * page.replace(form, "").count("<p>")


def test_very_long_pages_take_no_square_time():
    page = "<body>" + "".join(f"<p>{'word ' * (i % 40)}</p><ul><li><a>x</a></li></ul>" for i in range(12_000)) + "</body>"
    assert main_text(page)


def test_null_and_empty_pages_have_no_text():
    assert main_text(None) == main_text("") == main_text("<form></form>") == ""
