"""Generate small, skewed edge-case input tables in which one post, query and batch hold a third of the rows.

All names, addresses, comments and corrupted text in this module are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postlens.schemas import INPUT_TABLES
from tests.brute_force.expected import ExpectedResults

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

BASE_URL = "https://www.social.example"
NAMES = [
    "Acme Labs",
    "ACME\xa0 labs ",
    "Labs",
    "Birch Café",
    "Vik",
    "Ann Öst",
    "Bo Ek",
    "Cy Dahl",
    " ",
    "100% Oak",
]
SLUGS = ["acme-labs", "Birch-Cafe", "vik-group", "ann-ost"]
KEYWORDS = ["lantern day", "#FrostRun", "灯り週間", 'say "hi"', "Acme Labs"]
POST_URLS = [
    f"{BASE_URL}/posts/{SLUGS[n % 4].lower()}_p-activity-{n // 2}-{n}"
    for n in range(40)
]
URLS = POST_URLS + [
    POST_URLS[1].replace("https", "http"),
    POST_URLS[2].upper(),
    f"{POST_URLS[3]}?trk=a/b#c",
    f"{BASE_URL}/feed/update/urn:activity:3/",
    f"{BASE_URL}/posts/\N{FULLWIDTH TILDE}",
    f"{BASE_URL}/posts/🎉",
    f"{BASE_URL}/authwall",
    f"{BASE_URL}/company/",
    f"{BASE_URL}/company//acme-labs/company/x",
    "https://elsewhere.example/posts/1?from=social.example",
    "social.example/company/vik-group?x=/company/y",
    "not a url",
    "/",
]
DATES = [
    "2025-03-25T08:00:01.250Z",
    "2025-03-09T02:30:00.000Z",
    "2025-03-31T23:30:00-05:00",
    "2025-04-01 00:10+05:30",
    "2025-02-03T04:05:06.1234567-00:00",
    "2025-01-05T10:00:00.0000001+19:45",
    "2025-03-24",
    "2024-12-30T12:00",
    "2025-02-30",
    "2025-03-25T25:00",
    "2025-3-5",
    "2025",
    " 2025-03-24",
    "2025-03-24\n",
    "last week",
    "",
    None,
]
TEXTS = [
    "Acme Labs is hiring for LANTERN\xa0 DAY #Jobs #jobs #été",
    'We met Acme Labs, "twice"\\ \r\nat the #FrostRun a#b ##two #_1',
    "  vik says 灯り週間 🎉 #灯り #Jobs#no </script> } {",
    "Lantern day again. " * 9 + "#été #two",
    "0",
    " ",
    "",
    None,
]
RAW_COUNTS = [
    0,
    0.0,
    7,
    120,
    -3,
    12.9,
    1e30,
    True,
    None,
    [],
    [4],
    "0",
    "",
    " 42 ",
    "+5",
    "-5",
    "1,234",
    "1.2K",
    "4.1m",
    "1.5B",
    "1.2.3",
    "n/a",
]
COUNTER_TYPES = [
    "LikeAction",
    "CommentAction",
    "ShareAction",
    "likes and COMMENTS",
    "FollowAction",
    {"@type": "LikeAction"},
    None,
]
HTML_FRAGMENTS = [
    "<!DOCTYPE html>",
    "<?xml version='1.0'?>",
    "<title>\n A &amp; B &ampx </title>",
    "<TITLE lang=en></TITLE>",
    '<!-- <meta property="og:url" content="decoy"> 9 likes -- x -->',
    "<style>a>b{content:'5 likes <img src=\"https://cdn.example/in-a-style.png\">'}</style>",
    '<script>if(1<2){s="</p><title>no</title> 8 comments"}</script >',
    '<script type="application/json">{"articleBody":"settings"}</script>',
    '<script type="Application/LD+JSON">{"articleBody":"wrong case"}</script>',
    "<script type=application/ld+json> </script>",
    '<script type="application/ld&#x2B;json">'
    '\xa0[1, 2.50, "a", null, true, [{}], {"k": {"": [[]]}}]\xa0</script>',
    '<script type="application/ld+json">{"a":"} {"}</script>',
    '<script type="application/ld+json">{"a":1},{"b":2}</script>',
    '<script type="application/ld+json">{"a":1}] junk</script>',
    '<script type="application/ld+json">{"a":NaN} {"articleBody":"x","articleBody":null}{"b":</script>',
    '<meta property="og:title" content="">',
    "<meta content='Fish &amp;amp; chips > 3' PROPERTY=og:title />",
    '<meta name="og:title" content="By name">',
    '<meta name="og:image" content="https://cdn.example/by-name.png">',
    '<meta name="og:url" content="https://www.social.example/posts/by-name">',
    '<meta data-x="property=\'og:description\'" content="decoy">',
    '<meta property="OG:DESCRIPTION" content="wrong case">',
    '<meta content="first" property = "og&#58;description"\n content = " it\'s &#x1F310;&apos;&#150; ">',
    '<meta property="og:image" content>',
    '<meta property="og:image" content="https://cdn.example/a.png?x=1&amp;y=2">',
    '<meta name="description" content="Plain">',
    '<metadata property="og:title" content="no meta">',
    '<link rel="alternate canonical" href="https://www.social.example/posts/linked">',
    "<link rel=non-canonical href=x>",
    '<img src="https://cdn.ex/a.png"><img src="https://cdn.ex/ab.png"><img src="https://cdn.ex/&amp;.png">',
    '<IMG data-src="https://cdn.example/lazy.png" alt="a>b" SRC=https://cdn.example/a.png?x=1&amp;y=2>',
    "<b>3</b><i>comments</i>",
    "<p>1.2K&nbsp;likes, 1,234\n comment",
    "<p>3 Comments 4 commented 5 likes_ 6 likesé",
    "<p>done. likes 7 likes</p>",
    "<p> 1 < 2 &lt;b&gt; &notit; &nosuch; &#0;&#xD800;&#99999999999; &NotEqualTilde; &copy 2025 &nbsp;</p>",
]


def write_table(
    output_dir: Path, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the named input table's schema, filling missing columns with null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    path = (
        output_dir / f"{name}.parquet" / file_name
        if file_name
        else output_dir / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class EdgeCaseTableGenerator(random.Random):
    """Generate reproducible edge-case rows from a random seed."""

    def write(self, output_dir: Path) -> None:
        tables = {
            "campaigns": [self.campaign(n) for n in range(40)],
            "keyword_runs": [self.keyword_run(n) for n in range(12)],
            "page_fetches": self.with_copies([self.fetch(n) for n in range(330)]),
            "saved_files": [self.saved_file(n) for n in range(60)],
            "post_records": self.with_copies([self.record(n) for n in range(260)]),
            "post_master": [self.master_row(n) for n in range(50)],
            "record_files": [self.record_file(n) for n in range(50)],
            "tracked_companies": [
                self.company(n, name) for n, name in enumerate([*NAMES, None, "Nobody"])
            ],
            "tracked_keywords": [
                {"keyword_id": n, "keyword": keyword}
                for n, keyword in enumerate([*KEYWORDS, "Lantern  Day", " ", None])
            ],
            "search_responses": [],
        }
        for name, rows in tables.items():
            write_table(output_dir / "unanswered", name, rows)
        distinct_queries = {
            query
            for run in ExpectedResults(output_dir / "unanswered").campaigns()
            for query in run.found
        }
        distinct_queries |= {
            f'site:social.example/company "{name.strip()}"' for name in NAMES
        }
        distinct_queries |= {
            f'site:social.example/{section} "{keyword}"'
            for section in ("posts", "feed/update")
            for keyword in [*KEYWORDS, ""]
        }
        queries = sorted(distinct_queries) * 2
        queries += ['site:social.example/posts "lantern day"'] * (len(queries) // 2)
        tables["search_responses"] = self.with_copies(
            [self.response(n, query) for n, query in enumerate(queries)]
        )
        for name, rows in tables.items():
            write_table(output_dir, name, self.sample(rows, len(rows)))

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10)

    def some(self, values, max_count):
        return self.choices(values, k=self.randint(0, max_count))

    def maybe(self, share=0.75, **options):
        """Return a dict that includes each key with probability ``share``, set to a random one of its options."""
        return {
            key: self.choice(values)
            for key, values in options.items()
            if self.random() < share
        }

    def url(self):
        return POST_URLS[0] if self.random() < 1 / 3 else self.choice(URLS)

    def time(self):
        """Sample from a small set of timestamps to cover ties, exact boundaries and the New York DST gap."""
        return datetime(2025, 3, 9, 1) + timedelta(
            days=self.choice([-40, 0, 0, 0, 1, 30, 31]),
            minutes=15 * self.randrange(8),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def campaign(self, campaign_id):
        def make_delimited_text(values, separators, max_count):
            return self.choice(
                [
                    None,
                    *(
                        sep.join(self.some([*values, "", "\xa0"], max_count))
                        for sep in separators
                    ),
                ]
            )

        line_separators = ["\n", "\r\n", " \x0b", "\N{LINE SEPARATOR}\t", "\x85"]
        dates = [None, None, date(2025, 3, 24), date(2025, 3, 31)]
        return {
            "campaign_id": campaign_id,
            "submitted_at": self.time(),
            "search_mode": self.choice(
                ["event", "event", "company", "company", "urls", "urls", "URLS"]
            ),
            "keywords_text": make_delimited_text(KEYWORDS, line_separators, 3),
            "companies_text": make_delimited_text(
                NAMES[:5] + NAMES[-1:], line_separators, 3
            ),
            "urls_text": make_delimited_text(URLS, line_separators, 30),
            "only_company": self.random() < 0.6,
            "names_text": make_delimited_text(NAMES, [",", " , ", ",,"], 4),
            "slugs_text": make_delimited_text(SLUGS, [","], 3),
            "start_date": self.choice(dates),
            "end_date": self.choice(dates),
            "top_n": self.choice([None, None, 0, 2, 50]),
        }

    def keyword_run(self, run_id):
        keywords = (
            self.some([*KEYWORDS, "", " lantern day", None], 5) if run_id else None
        )
        return {
            "run_id": run_id,
            "started_at": self.time(),
            "keywords": keywords,
            "top_n": self.choice([None, 1, 4, 20]),
        }

    def response(self, response_id, query):
        links = [*URLS, "", 5, None]
        if '/company "' in query:
            links = [
                *(
                    f"{BASE_URL}/company/{slug}{suffix}"
                    for slug in SLUGS
                    for suffix in ("", "/posts/?x=1", "-2#a")
                ),
                *links[-9:],
            ]
        results = [
            (
                self.maybe(link=links, formattedUrl=links)
                if self.random() < 0.9
                else self.choice([None, "x"])
            )
            for _ in range(12)
        ]
        valid_body = json.dumps({"organic_results": results[: self.randrange(13)]})
        invalid_bodies = [
            None,
            "",
            "[]",
            "{}",
            '{"organic_results": {}}',
            valid_body[:-1],
            valid_body + "x",
            "<html>",
        ]
        return {
            "response_id": response_id,
            "query_text": query,
            "requested_at": self.time(),
            "http_status": self.choice([200] * 8 + [429, None]),
            "body": valid_body if self.random() < 0.8 else self.choice(invalid_bodies),
        }

    def byline(self):
        author = {
            "@type": self.choice(["Organization", "Person", "person"])
        } | self.maybe(
            name=[*NAMES, ""],
            url=[f"{BASE_URL}/company/{self.choice(SLUGS)}", ""],
            sameAs=[f"{BASE_URL}/in/ann-ost"],
            interactionStatistic=[
                {
                    "userInteractionCount": self.choice(
                        [0, 15, 2300, 40_000, -1, 12.0, "9"]
                    )
                }
            ],
        )
        return self.choice(
            [author] * 6
            + [[author, "x"], self.choice(NAMES), ["Ann Öst"], [0], [], {}, None, 7]
        )

    def posting(self):
        counters = [
            self.maybe(
                0.9,
                interactionType=COUNTER_TYPES,
                userInteractionCount=RAW_COUNTS,
                interactionCount=RAW_COUNTS,
            )
            for _ in range(4)
        ]
        images = [
            "https://cdn.example/a.png?x=1&y=2",
            "s.png",
            {"url": 'é"\\.png'},
            {"url": ""},
            ["listed.png"],
            {},
            None,
        ]
        comments = [
            self.maybe(
                author=[{"name": self.choice([*NAMES, "", 5])}] * 5 + ["Bo Ek"],
                creator=[{"name": "Di Falk"}],
                text=["Well done", "", 5],
                datePublished=DATES[:9] + DATES[-3:],
                interactionStatistic=[
                    {"userInteractionCount": self.choice(RAW_COUNTS)}
                ],
            )
            for _ in range(4)
        ]
        post_types = [
            "SocialMediaPosting",
            "VideoObject",
            ["Thing", 5, "VideoObject"],
            "Article",
            "",
        ]
        return {
            self.choice(["@type", "@type", "type"]): self.choice(post_types)
        } | self.maybe(
            articleBody=TEXTS,
            headline=[*TEXTS, 2025, 1.5, False, {"a": [1], "b": "é"}],
            name=["A name", 0],
            description=TEXTS,
            datePublished=DATES,
            uploadDate=DATES,
            comment=[comments, [None, *comments[:2]], comments[0]],
            interactionStatistic=[
                counters,
                counters[0],
                [counters[0], "hidden", counters[1]],
                [],
                "none",
            ],
            interactionStatistics=[counters[2:]],
            sharedContent=[
                self.maybe(url=URLS, image=images, thumbnail=images),
                "text",
            ],
            **dict.fromkeys(
                ["thumbnailUrl", "image", "thumbnail", "thumbnailImage"], images
            ),
            **{key: [self.byline()] for key in ("author", "creator", "publisher")},
        )

    def html(self, url):
        def make_jsonld_script():
            text = json.dumps(self.posting(), ensure_ascii=self.random() < 0.5).replace(
                "</", "<\\/"
            )
            variants = [text] * 5 + [
                f"\n {text} \n",
                f'[{{"a": 1}}, {text}]',
                f'{{"a":1}} {text}',
                f'{{"@graph": [{text}]}}',
                text[:-9],
            ]
            return f"<script nonce='a>b' TYPE=\"application/ld+json\">{self.choice(variants)}</SCRIPT>"

        og_url_tag = f'<meta property="og:url" content="{escape(self.choice([url, self.url()]))}">'
        fragments = [
            *self.some(HTML_FRAGMENTS, 12),
            *self.some([og_url_tag], 2),
            *(make_jsonld_script() for _ in range(self.choice([0, 1, 1, 1, 2]))),
        ]
        suffix = self.choice(
            [
                "",
                "",
                "",
                "tail &amp",
                '<script type="application/ld+json">{"articleBody": "open"}',
            ]
        )
        return "".join(self.sample(fragments, len(fragments))) + suffix

    def fetch(self, fetch_id):
        url = self.url()
        html = self.html(url) if self.random() < 0.92 else self.choice([None, ""])
        status = (
            self.choice([200] * 9 + [429, 500, None]) if url != POST_URLS[5] else 404
        )
        return {
            "fetch_id": fetch_id,
            "fetched_url": url,
            "fetched_at": self.time(),
            "http_status": status,
            "html": html,
        }

    def saved_file(self, index):
        path_template = self.choice(
            ["p{}.html"] * 6
            + [
                "P {} (1).HTML",
                "_{}.html",
                ".{}.html",
                "{}.htm",
                "{}.html.bak",
                "sub/{}.html",
            ]
        )
        byte_prefixes = [
            b"",
            b"\xef\xbb\xbf",
            b"a\r\nb\rc",
            b"\r\xff\n\xe2\x82",
            b"\xf0\xef\xbf\xbd\x01b\x01\xc0a\xed\xa0\x80",
        ]
        content = (
            self.choice(byte_prefixes) + self.html(self.url()).encode()
            if self.random() < 0.9
            else b""
        )
        return {
            "file_path": path_template.format(index),
            "modified_at": self.time(),
            "file_bytes": content,
        }

    def post(self):
        external_urls = [
            "HTTP://WWW.News.example:80/a",
            "https://www.www.news.example?a",
            "https://news.example/b",
            "https://www./",
            "ftp://x",
        ]
        return self.maybe(
            0.92,
            url=[self.url()],
            fetched_url=[self.choice(URLS)] + [None] * 6,
            title=TEXTS[:2] + TEXTS[-2:],
            description=TEXTS,
            content=TEXTS,
            author=[*NAMES, ""],
            date_published=DATES[:8] + DATES,
            shared_url=URLS + external_urls * 3,
            source_file=["a/b.html", "c.html", ""],
            **dict.fromkeys(
                ["likes", "comments", "reposts"], [0, 0, 1, 5, -2, 99, 1000, 2**40]
            ),
        )

    def record(self, record_id):
        non_post_blocks = [
            "{broken",
            "[1]",
            "7",
            None,
            json.dumps({"publisher": self.byline()}),
        ]
        return self.post() | {
            "record_id": record_id,
            "batch_id": self.choice([0, 0, 0, 1, 2, 3, 4, 5, 6]),
            "writer": self.choice(["keyword", "folder", "campaign"] * 4 + ["Keyword"]),
            "parsed_at": self.time(),
            "images": self.some(["a.png", 'é "b",\\/\n.png', "", None], 3),
            "raw_jsonld": self.some(non_post_blocks, 2)
            + [json.dumps(self.posting())] * (self.random() < 0.9),
        }

    def master_row(self, index):
        manual_edits = self.maybe(
            images=["[]", '["a"]', '["a"', "[] x", "{}", ""],
            raw_jsonld_present=[True, False],
        )
        return (
            self.post()
            | manual_edits
            | self.maybe(0.1, url=[" ", f" {POST_URLS[0]}"])
            | {"row_no": 3 * index - 6}
        )

    def record_file(self, index):
        def make_record():
            counts = dict.fromkeys(
                ["likes", "comments", "reposts"], [*RAW_COUNTS, "12.9", "-7.5"]
            )
            return self.maybe(
                url=URLS,
                title=[*TEXTS, 5],
                author=[*NAMES, ["x"]],
                images=[[], ["a", 1]] * 3 + [None, "a"],
                notes=[1],
                **counts,
            )

        object_json = json.dumps(make_record(), indent=4)
        array_json = json.dumps([make_record(), None, 3, make_record()], indent=4)
        text = self.choice(
            [object_json] * 4
            + [array_json] * 4
            + [object_json[:-1], object_json + object_json, "", "[]", "{}", "5", "null"]
        )
        return {
            "file_name": f"{index}.json",
            "modified_at": self.time(),
            "json_text": text,
        }

    def company(self, company_id, name):
        return {"company_id": company_id, "company_name": name} | self.maybe(
            0.6, slug=[*SLUGS, " "], sector=["food", "tech"]
        )
