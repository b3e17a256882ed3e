"""Main text of invented pages, with a labeller that has seen composed pages only."""

import resource

import pytest

from summitry.llm import main_text

SAMPLE = ["<nav><a>Start</a></nav><article><p>Some sentences about the sea and ships, and what the crews ate on long journeys.</p>"
          "<p>More of them follow here, with harbours, weather and cargo.</p></article><footer>Imprint</footer>"]


@pytest.fixture(scope="module")
def labeller():
    return main_text.train(SAMPLE)


def test_lists_and_tables_inside_an_article_stay(labeller):
    page = ("<body><nav><ul><li><a href='/'>Home</a></li><li><a href='/r'>Recipes</a></li></ul></nav><article class='recipe'>"
            "<h1>Flat bread</h1><p>Good with soup, and ready in half an hour.</p><h2>Ingredients</h2>"
            "<ul class='ingredients'><li>200 g flour</li><li>1 spoon of oil</li><li>Salt</li></ul>"
            "<ol><li>Mix everything.</li><li>Bake it in a hot pan.</li></ol>"
            "<table><tr><th>Energy</th><th>Fat</th></tr><tr><td>900 kJ</td><td>4 g</td></tr></table>"
            "<dl><dt>Serves</dt><dd>Four people</dd></dl></article>"
            "<aside class='sidebar'><ul><li>Soup of the week</li><li>Ten quick salads</li></ul></aside>"
            "<div class='related'><ul><li><a href='/b'>Rye bread</a></li><li><a href='/c'>Corn bread</a></li></ul></div>"
            "<footer><ul><li><a href='/i'>Imprint</a></li></ul></footer>")
    assert next(labeller.main_texts(iter([page]))).split("\n\n") == [
        "Flat bread", "Good with soup, and ready in half an hour.", "Ingredients", "200 g flour", "1 spoon of oil", "Salt",
        "Mix everything.", "Bake it in a hot pan.", "Energy", "Fat", "900 kJ", "4 g", "Serves", "Four people"]


def test_a_very_long_page_is_read_whole_in_bounded_memory(labeller):
    long = "<body><nav><a href='/'>Home</a></nav><article>" + "<p>One more line of the log.</p>" * 60_000 + "</article>"
    pages = [None, "", *SAMPLE * 40, long, *SAMPLE * 40]
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = list(labeller.main_texts(iter(pages)))
    assert (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / 1024 < 500
    assert len(found) == len(pages) and found[:2] == ["", ""]
    assert found[42].count("One more line of the log.") == 60_000
    assert {text.count("\n\n") for text in found[2:42] + found[43:]} == {1}
