from larder.llm.personal_data import build_graph, find_spans, fit


def test_numbers_are_found_without_any_pattern_match():
    # all contact data is made up for the test
    model = fit([f"write to user{k}.x@mail{k % 7}.example.com or +1 (555) 555-{1000 + k}, version 2.{k}" for k in range(50)])
    text = "Call (415) 555-2671 now"
    for other in ("", " from 10.0.0.1"):
        found = [s for s in find_spans([text + other], model)[0] if not s[3]]
        assert " ".join(text[a:b] for a, b, _, _ in found).endswith("555-2671")


def test_numbers_with_and_without_codes_are_linked():
    # made-up numbers
    graph = build_graph(["+1-415-555-2671 or so, then 415-555-2671 and later 555-2671, not 555-2672"], [[]])
    assert [tuple(e) for e in graph.edges if e[2] == 1] == [(0, 1, 1), (1, 2, 1)]
