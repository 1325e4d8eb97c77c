from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from featurecast.llm.token_counts import PieceAutomaton, count_tokens
from featurecast.llm.vocabularies import resolve_tokenizer_path, load_word_pieces
from tests.llm.samples import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

short_bytes = st.text("abc", min_size=1, max_size=5).map(str.encode)


def count_tokens_with_backtracking(word, pieces):
    remaining, count = b" " + word, 0
    while remaining:
        match_ends = [
            end for end in range(1, len(remaining) + 1) if remaining[:end] in pieces
        ]
        if not match_ends:
            return 0
        remaining, count = remaining[match_ends[-1] :], count + 1
    return count


@given(
    st.sets(short_bytes), st.sets(short_bytes), st.lists(st.integers(0, 99), max_size=6)
)
def test_automaton_count_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, indices
):
    pieces = {b" " + piece for piece in initial_pieces} | continuation_pieces
    subwords = sorted(initial_pieces | continuation_pieces | {b"a"})
    word = b"".join(subwords[index % len(subwords)] for index in indices)
    assert PieceAutomaton.build(pieces).count(word) == count_tokens_with_backtracking(
        word, pieces
    )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    syllables = SYLLABLES["south"][:-1]
    stems = [*syllables, "delu", "deluya", "xiq", "ua"]
    vocabulary = {
        token: i for i, token in enumerate(["?", *stems, *(f"##{s}" for s in stems)])
    }
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    texts = [generate_text(i, 200, "south").replace(". ", "\u3000") for i in range(30)]
    actual = collect_by_doc_id(
        count_tokens(
            documents(spark, texts), load_word_pieces(tmp_path / "pieces.json")
        )
    )
    for i, encoding in enumerate(tokenizer.encode_batch(texts)):
        assert actual[i][1:] == (200, len(encoding.ids), encoding.ids.count(0))


def test_byte_level_vocabulary_produces_no_unknown_tokens(spark):
    pieces = set(load_word_pieces(resolve_tokenizer_path("byte_bpe_50k.json")))
    texts = [
        "the unbelievable 😀",
        *(generate_text(1, 100, language) for language in SYLLABLES),
    ]
    actual = collect_by_doc_id(count_tokens(documents(spark, texts), pieces))
    for i, text in enumerate(texts):
        expected = sum(
            count_tokens_with_backtracking(word.encode(), pieces)
            for word in text.split()
        )
        assert (actual[i].n_tokens, actual[i].n_unknown) == (expected, 0)


def test_handles_edge_cases(spark):
    pieces = [b" a", b"a", b"aa"]
    actual = collect_by_doc_id(
        count_tokens(
            make_edge_case_documents(spark, "aaaa b", "a" * 2_000_001), pieces
        ),
        7,
    )
    empty = (0, 0, 0)
    short = (2, 4, 1)
    long = (1, 1_000_001, 0)
    expected = {1: empty, 2: empty, 3: empty, None: short, 4: short, 5: long}
    assert {i: row[1:] for i, row in actual.items()} == expected
    assert count_tokens(documents(spark, []), pieces).collect() == []
