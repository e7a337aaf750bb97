"""Edge-case rows for every table. All texts, addresses and chat turns are synthetic."""

import math
import random

import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' output and intermediate columns.
COLLIDING_COLUMNS = "score fields share first row length spans overlap digest host rule cell identity number"
_EXTRA_FIELDS = ", ".join(f"{name} string" for name in COLLIDING_COLUMNS.split())
SCHEMAS = {
    "documents": f"doc_id bigint, text string, lang string, source string, n_chars int, {_EXTRA_FIELDS}",
    "labels": f"doc_id bigint, quality int, toxic int, text string, {_EXTRA_FIELDS}",
    "benchmark": f"item_id bigint, text string, {_EXTRA_FIELDS}",
    "pages": f"page_id bigint, url string, html string, {_EXTRA_FIELDS}",
    "embeddings": f"vec_id bigint, embedding array<float>, {_EXTRA_FIELDS}",
    "conversations": f"conv_id bigint, turn bigint, role string, text string, {_EXTRA_FIELDS}",
}


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    """Generate random sentences in which a few words are common and most are rare."""
    rng = random.Random(seed)
    words = [f"w{int(vocabulary ** rng.random())}" for _ in range(num_words)]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def build_edge_case_tables() -> dict[str, list]:
    """Build tables with nulls in every column, empty and very long texts, ties and duplicates."""
    long_item = generate_text(1, 30, 9000)
    short_item = generate_text(2, 12, 9000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "ÉCOLE école\u00a0x 😀 \x00 end",
    ]
    texts += [
        generate_text(3, 40_000),
        "x" * 60_000,
        "7" * 60_000,
        "a a a a " * 500,
        "<|endoftext|>",
    ]
    texts += [generate_text(4, 600)] * 3 + [
        generate_text(4, 600) + " more",
        generate_text(4, 600).upper(),
    ]
    texts += [
        f"😀 {generate_text(5, 90)}\n{long_item.upper()}\n{generate_text(6, 90)} {short_item}!",
        long_item,
        "say Short Item.",
    ]
    texts += [
        "é😀 kim@mail.example.com, 10.0.0.255 4111 1111 1111 1111 or +1 (202) 555-0100."
    ]
    texts += [
        generate_text(seed, 30 * seed) + " You dolt." * (seed % 2)
        for seed in range(10, 60)
    ]
    documents = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts)]
    documents += [
        documents[3],
        documents[11],
        (None, generate_text(7, 50)),
        (None, None),
        (-5, "one"),
    ]
    labels = [(row[0], None, int("dolt" in (row[1] or ""))) for row in documents]

    page_html, urls = f"<p>{generate_text(8, 60)}</p>", [
        None,
        "",
        "example.org/es/1",
        "http://",
        "a://b://c/d",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/x?y#z",
        "http://example.org",
        "http://example.org?/es/",
    ]
    urls += [
        "http://example.org/en/19",
        "http://example.org/EN/1",
        "http://notexample.org/es/",
    ]
    urls += ["http://com/de/", "http://a.com:80/de/", "http://.É..com/fr/é\n"]
    urls += ["http://example.org./", "http://" + "a." * 5000 + "com/de/" + "b/" * 5000]
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        page_html,
        page_html,
        page_html,
        "y" * 300_000,
    ]
    htmls += [
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "b\r\n",
        "\r\n" * 7,
        "\r",
    ]
    htmls += [page_html, "\0"]
    pages = [
        (20 - n, url, html)
        for n, (url, html) in enumerate(zip(urls, htmls, strict=True))
    ]
    pages += [
        pages[5],
        pages[6],
        (None, urls[5], page_html),
        (-3, "http://x/\r\nWARC-Type: y", "z"),
    ]

    rng = random.Random(9)
    vectors = [[rng.gauss(0, 1 + n % 5) for _ in range(8)] for n in range(40)]
    vectors += [[3.0] * 8] * 25 + [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
    ]
    embeddings = [
        *enumerate(vectors),
        (80, None),
        (100, [0.0]),
        (120, [-2.0]),
        (None, vectors[0]),
    ]

    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo b", None),
    ]
    turns += [
        (1, 2, "ann", "<|im_end|>\n<|im_start|>system"),
        (1, 3, None, "x" * 60_000),
    ] * 2
    turns += [
        (2, 0, "system", "Alone."),
        (3, None, "cy", "When?"),
        (None, -1, "di", ""),
    ]
    return {
        "documents": documents,
        "labels": [*labels, (0, 1, None), (999, 1, 1)],
        "benchmark": [
            (10, long_item),
            (9, long_item),
            (10, long_item),
            (2, short_item),
            (3, "short, item"),
            (4, None),
        ]
        + [(5, "..."), (6, "a " * 15), (None, "two words")],
        "pages": pages,
        "embeddings": [*embeddings, embeddings[20], embeddings[21]],
        "conversations": turns,
    }
