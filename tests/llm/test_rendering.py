"""Text inside formulas and drawings, cells across several rows or columns, and broken pages."""

from __future__ import annotations

import time

import pytest

from tripgrid.llm.rendering import render


@pytest.mark.parametrize("html, text", [
    ("<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x = 1</annotation></semantics></math> holds", "If x=1 holds"),
    ("<p>See <svg><title>t</title><defs/><desc>d</desc><path d='M0'/><text>North</text><text>South</text></svg>!", "See North South !"),
    ("<svg><defs><text>x</text></defs></svg><desc>shown</desc>", "shown"),
])
def test_formulas_and_drawings_show_their_text(html, text):
    assert render(html) == text


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td colspan=2>a long title<td>c<tr><td>1<td>2<td>3</table>", "a long title  c\n1  2          3"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
    ("<table><tr><td colspan=x>a<td rowspan=''>b<tr><td>c<td>d</table>", "a  b\nc  d"),
])
def test_cells_stay_in_their_columns(html, text):
    assert render(html) == text


BROKEN = {
    "nested blocks": "<div>x", "quotes without an end": "<p a=\"", "one quote": "<p a='>x", "tags without an end": "<b <i ",
    "lists": "<ul><li>x", "tables": "<table><tr><td>x", "cells": "<td colspan=1000 rowspan=9>x", "paragraphs around tables": "<p>x<table><td><b>",
    "inline": "x<b>y</b> ", "ends": "</div><i>", "comments": "<!-- <! ", "formulas": "<math><mi/>x",
}


@pytest.mark.parametrize("part", BROKEN.values(), ids=BROKEN)
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    # Made-up pages of 1 MB; each repeats one mistake.
    html = "<table><tr>" * part.startswith("<td") + part * (1_000_000 // len(part))
    start = time.process_time()
    text = render(html)
    assert time.process_time() - start < 30
    if "x" in part and "'" not in part:
        assert text.count("x") == html.count("x")


def test_deep_elements_keep_their_lines_and_hidden_ones_stay_hidden():
    deep = "<div>" * 2000
    assert render(deep + "a<div hidden>b<p>c</p></div>d<div>e <b>f</b></div>g") == "ad\ne f\ng"
