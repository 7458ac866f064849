"""Pages with cut-off or badly quoted tags."""

import time

from tunestar.llm import extraction


def texts(page):
    return [b.text for b in extraction.blocks(page)]


def test_cut_off_tags_take_no_time():
    attributes = " ".join(f'a{i}="{i}"' for i in range(10_000))
    begun = time.perf_counter()
    assert texts(f"<p>One</p><p>Two</p><a {attributes}")[:2] == ["One", "Two"]
    assert time.perf_counter() - begun < 1


def test_quotes_in_tags():
    assert texts("""<p title="a > b">One</p><p title='x">Two</p>""") == ["One", "Two"]
    assert texts('<p class=a>One</p><p title="never closed>Two</p>') == ["One", "Two"]
