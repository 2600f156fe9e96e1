"""The operators' text functions against plain implementations."""

import random
import re
import time

import numpy as np
import pytest

from sensorlake.llm import decontamination, main_text, near_duplicates, packing, personal_data, toxicity

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_equals_plain_patterns():
    draw = random.Random(1)
    checks = {kind.name: kind.check for kind in personal_data.KINDS}
    for _ in range(20_000):
        text = "".join(draw.choice("0123456789+-() .@aZ%_1234") for _ in range(draw.randrange(50)))
        found = [(start, end, kind) for kind, start, end, _ in personal_data.find_spans(text) if kind in PLAIN]
        plain = sorted((m.start(), order, m.end(), kind) for order, kind in enumerate(PLAIN)
                       for m in re.finditer(PLAIN[kind], text) if checks[kind](m[0]))
        assert found == [(start, end, kind) for start, _, end, kind in plain], text


def test_checks_and_context_of_personal_data():
    # Made-up and documented example numbers.
    kinds = lambda text: [span[0] for span in personal_data.find_spans(text)]
    assert kinds("pay 4111 1111 1111 1111 now") == ["card"] and kinds("pay 4111 1111 1111 1112 now") == []
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32") == ["iban"] and kinds("GB83 WEST 1234 5698 7654 32") == []
    assert kinds("SSN: 123-45-6789") == ["ssn"] and kinds("part 123-45-6789") == []


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "<a '" * 50_000, "1." * 100_000):
        personal_data.find_spans(run)
        main_text.main_text(run)


PAGE = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy this and that, it is the best of all the things in the world for you and for me today.</div>
<article><h1>A  title</h1><p>It was the best of times, it was the worst of times, and so on &amp; on for the reader.<br>End
<p>Short.</article><div class="comments"><p>I liked it.</p></div><footer>&copy; me</footer></body></html>"""


def test_menus_with_many_open_tags_end():
    article = "This is the text of the article, and it is long enough to be told from a menu of the page."
    assert main_text.main_text(f"<nav>{'<tr><td>entry' * 150}</nav><p>{article}</p>") == article


ARTICLE = "This is the text of the article, and it is long enough to be told from a menu of the page."


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><p>{}</p><div class="left-sidebar">Links</div></div>',
    '<body class="no-sidebar"><article><p>{}</p></article></body>',
    '<div class="sidebar"><main><p>{}</p></main></div>',
    '<svg width="1" /><p>{}</p>', "<iframe src='x'><p>{}</p>", "<template><p>{}</p>", "<a name='top'/><p>{}</p>",
    '<p title="a < b > c">{}</p>', "<p title='it's>{}</p>", '<p>{}</p><script>let x = "',
])
def test_articles_on_unusual_pages(page):
    assert main_text.main_text(page.format(ARTICLE)) == ARTICLE


@pytest.mark.parametrize("part", ["<a ", "<a '", '<a "', "<!", "</svg", "<svg>", "<p class=x ", "<!--", "<div>", "&", "<svg></svg "])
def test_broken_pages_take_no_longer_than_others(part):
    start = time.perf_counter()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 10


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == (
        "A title\n\nIt was the best of times, it was the worst of times, and so on & on for the reader. End\n\nShort.")
    assert main_text.main_text("") == "" and main_text.main_text("<p>Hello") == "Hello"


def test_leaks_equal_a_search_for_every_window():
    draw = random.Random(2)
    words = lambda n: [draw.choice([b"a", b"b", b"c"]) for _ in range(n)]
    for _ in range(200):
        items = [(str(i), words(draw.randrange(0, 9))) for i in range(5)]
        automaton, text = decontamination.SuffixAutomaton(items, window=4), words(40)
        hit, names = set(), set()
        for name, item in items:
            size = min(4, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for at in range(len(text) - size + 1):
                    if text[at:at + size] == item[i:i + size]:
                        hit.update(range(at, at + size))
                        names.add(name)
        found = list(automaton.matches(text))
        assert {i for start, end, _ in found for i in range(start, end)} == hit
        assert {name for _, _, held in found for name in held} == names


def test_spans_are_cut_out_of_the_text():
    assert decontamination.without_spans("One, two THREE. Four!", [(1, 3)]) == "One, . Four!"


@pytest.mark.parametrize("cells", [0, 4_000_000])
def test_banded_alignment_equals_full_alignment(monkeypatch, cells):
    monkeypatch.setattr(near_duplicates, "DIAGONAL_CELLS", cells)
    draw = random.Random(3)
    for _ in range(1500):
        a = [draw.randrange(5) for _ in range(draw.randrange(20))]
        b = [x for x in a if draw.random() < 0.9] + [draw.randrange(5) for _ in range(draw.randrange(4))]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        most = draw.randrange(10)
        got = near_duplicates.edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), most)
        assert got == min(row[-1], most + 1)


def test_words_encode_as_the_whole_text():
    encoder = packing.WordEncoder(packing.tokenizer_path())
    for text in ("It's  a test\n\n of 12 things...", "İI ΑΣ ΑΣ. é ́x", "<|endoftext|> a", "", " \t ", "x\x1cy\r\nz", "Don't! STOP"):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(whole, "<u4").tobytes()


def test_plain_words_need_no_normalising():
    encoder, text = packing.WordEncoder(packing.tokenizer_path()), "s don re été straße über año a ll œuvre anblewh oftionnten"
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.encode("œuvre")
    encoder.tokenizer = None
    assert encoder.encode(text) == np.array(whole, "<u4").tobytes()


def test_toxicity_of_texts_not_learned_from():
    draw = random.Random(4)
    syllables = ["ka", "lo", "mi", "ten", "ru", "sha", "vo", "pel", "din", "or"]
    prose = lambda n: ["".join(draw.choice(syllables) for _ in range(draw.randrange(1, 5))) for _ in range(n)]

    def text(toxic):
        # "grumblefink" is a made-up insult.
        words = prose(80)
        for _ in range(4 * toxic):
            words.insert(draw.randrange(80), "grumblefink")
        return " ".join(words)

    model = toxicity.fit([text(1) for _ in range(90)], [text(0) for _ in range(180)])
    score = lambda t: float(np.dot(toxicity._features(model, t), model.weights))
    assert sum(score(text(1)) > 0 for _ in range(50)) >= 47 and sum(score(text(0)) > 0 for _ in range(50)) <= 3
    assert toxicity.fit([], []).weights[0] < -5
