"""Expected results for queries that cannot be expressed in SQL. Each method is named after its query."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache, cached_property
from hashlib import sha256
from itertools import product
from operator import itemgetter

import pyarrow.parquet as pq

from tests.brute_force.reading import (
    INVALID,
    Page,
    as_text,
    get_nested,
    first_non_empty,
    parse_utc_datetime,
    kind,
    as_list,
    parse_datetime,
    parse_strict_json,
    to_int64_or_none,
)

SITE = "social.example"
POSTS, FEED, COMPANY = (
    f"site:{SITE}/{section}" for section in ("posts", "feed/update", "company")
)
# Substrings that identify a post URL.
POST_MARKERS = ("/posts/", "/feed/update/", "/activity:", "/activity/")
COUNTS = ["likes", "comments", "reposts"]
COMMON_COLUMNS = [
    "url",
    "title",
    "author",
    "content",
    "likes",
    "comments",
    "date_published",
    "images",
]
COLUMNS_BY_WRITER = {
    "keyword": [*COMMON_COLUMNS, "shared_url", "description", "source_file"],
    "folder": [
        *COMMON_COLUMNS,
        "shared_url",
        "description",
        "source_file",
        "raw_jsonld_present",
    ],
    "campaign": [*COMMON_COLUMNS, "reposts", "fetched_url"],
}
MASTER_COLUMNS = ["row_no", *COLUMNS_BY_WRITER["folder"], "reposts", "fetched_url"]
OUTCOMES = ["failed", "not_company", "out_of_range", "kept"]


def pick(row, *columns):
    return {column: row.get(column) for column in columns}


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def distinct(values):
    return list(dict.fromkeys(values))


def normalize_key(text):
    return " ".join((text or "").split()).lower()


def is_post(url):
    return SITE in url and any(marker in url for marker in POST_MARKERS)


def record_key(url):
    return url.replace("https://", "").replace("http://", "").replace("/", "_")


def extract_slug(url):
    path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "", re.split("[?#]", url)[0])
    segments = re.findall("[^/]+", path)
    company_slugs = [
        segment
        for previous, segment in zip(segments, segments[1:])
        if previous == "company"
    ]
    return get_nested(company_slugs + segments[-1:], 0)


def split_terms(text, separator=None):
    items = (text or "").split(separator) if separator else (text or "").splitlines()
    return list(filter(None, map(str.strip, items)))


def is_by_company(post, names, slugs):
    bylines = [
        first_non_empty(json.loads(text), "author", "creator", "publisher")
        for text in post["raw_jsonld"]
    ]
    author_names = [
        post["author"],
        *(
            byline if kind(byline) == "string" else as_text(get_nested(byline, "name"))
            for byline in bylines
        ),
    ]
    urls = [
        post["url"],
        *(as_text(first_non_empty(byline, "url", "sameAs")) for byline in bylines),
    ]
    body = normalize_key(first_non_empty(post, "content", "description"))
    matches = (
        normalize_key(term) in normalize_key(text)
        for term, text in [*product(names, author_names), *product(slugs, urls)]
    )
    return any(matches) or body.startswith(tuple(map(normalize_key, names)))


def upsert_records(master, records):
    """Return a copy of the master table with the records upserted by URL, in order."""
    rows = [dict(row) for row in master]
    first_row_by_url = {row["url"]: row for row in reversed(rows)}
    for record in records:
        if record["url"] is None or record["url"] not in first_row_by_url:
            rows.append(dict.fromkeys(MASTER_COLUMNS))
            first_row_by_url[record["url"]] = rows[-1]
        filled_counts = {
            name: record.get(name) or 0
            for name in COUNTS
            if record["writer"] == "campaign"
        }
        flattened = {
            "images": json.dumps(record["images"], ensure_ascii=False),
            "raw_jsonld_present": record["raw_jsonld"] != [],
        }
        first_row_by_url[record["url"]].update(
            pick(
                record | filled_counts | flattened, *COLUMNS_BY_WRITER[record["writer"]]
            )
        )
    return rows


def parse_stored_count(raw):
    is_numeric = kind(raw) == "number" or (
        kind(raw) == "string" and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", raw)
    )
    return to_int64_or_none(Decimal(raw)) if is_numeric else None


def walk_json_paths(value, path):
    children = (
        value.items()
        if kind(value) == "object"
        else [(None, item) for item in as_list(value)]
    )
    for key, child in children:
        child_path = f"{path}[]" if key is None else f"{path}.{key}"
        yield child_path, kind(child)
        yield from walk_json_paths(child, child_path)


class Campaign:
    """A single campaign evaluated against the logs as of ``cut_off``."""

    def __init__(self, form, tables, cut_off, reduced):
        self.form = form
        self.id = pick(form, "campaign_id")
        self.tables = tables
        self.cut_off = cut_off
        self.mode = form["search_mode"]
        self.names = (
            split_terms(form["names_text"], ",") if form["only_company"] else []
        )
        self.typed = split_terms(form["slugs_text"], ",")
        self.wanted = []
        self.slugs = (
            self._resolved() if self.names and self.mode in ("event", "company") else []
        )
        top_n = 8 if form["top_n"] is None else form["top_n"]
        self.found = {
            query: {
                link
                for link, _ in tables.hits(query, top_n, cut_off)
                if link and SITE in link
            }
            for query in self._queries()
        }
        self.wanted += [(query, top_n) for query in self.found]
        self.pasted = split_terms(form["urls_text"]) if self.mode == "urls" else []
        self.candidates = sorted(set(self.pasted).union(*self.found.values()))
        self.posts = {url: self._read(url, reduced) for url in self.candidates}
        self.outcomes = {url: self._judge(post) for url, post in self.posts.items()}
        self.kept = [
            self.posts[url] for url in self.candidates if self.outcomes[url] == "kept"
        ]

    def _resolved(self):
        slugs = self.typed
        for name in self.names:
            matching_slugs = [slug for slug in slugs if name.lower() in slug.lower()]
            self.wanted += [] if matching_slugs else [(f'{COMPANY} "{name}"', 6)]
            slugs = slugs + [
                slug
                for slug in self.tables.discovered(name, self.cut_off)
                if not matching_slugs and slug not in slugs
            ]
        return slugs

    def _queries(self):
        keywords = split_terms(self.form["keywords_text"])
        companies = split_terms(self.form["companies_text"])

        def build_phrase_queries(*phrases):
            return [
                " ".join([section, *(f'"{phrase}"' for phrase in phrases)])
                for section in (POSTS, FEED)
            ]

        def build_scoped_queries(keyword, names):
            slug_queries = (
                [
                    f'{COMPANY}/{slug} "{keyword}"',
                    build_phrase_queries(f"{SITE}/company/{slug}", keyword)[0],
                ]
                for slug in self.slugs
            )
            return sum(
                [
                    *slug_queries,
                    *(build_phrase_queries(keyword, name) for name in names),
                ],
                [],
            )

        def build_company_queries(name):
            slug_queries = (
                [f"{COMPANY}/{slug}", f'{COMPANY}/{slug} "{name}"']
                for slug in self.slugs
            )
            return sum(
                [
                    *slug_queries,
                    build_phrase_queries(name),
                    *(build_scoped_queries(keyword, [name]) for keyword in keywords),
                ],
                [],
            )

        queries_by_mode = {
            "event": (
                build_phrase_queries(keyword) + build_scoped_queries(keyword, companies)
                for keyword in keywords
            ),
            "company": map(build_company_queries, companies),
        }
        return sum(queries_by_mode.get(self.mode, []), [])

    def _read(self, url, reduced):
        fetch = self.tables.last_page(url, self.cut_off)
        if fetch is None:
            return None
        page = Page(fetch["html"])
        post = page.record(url)
        if reduced:
            post = page.reduced_record() | {
                "author": None,
                "raw_jsonld": list(map(json.dumps, page.whole_objects())),
            }
        counts = {name: post.get(name) or 0 for name in COUNTS}
        return (
            post
            | counts
            | {
                "url": post["url"] or url,
                "fetched_url": url,
                "engagement": sum(counts.values()),
                "writer": "campaign",
            }
        )

    def _judge(self, post):
        if post is None:
            return "failed"
        if self.names and not is_by_company(post, self.names, self.typed or self.slugs):
            return "not_company"
        published_at = parse_datetime(post["date_published"])
        start = self.form["start_date"] or date.min
        end = self.form["end_date"] or date.max
        return (
            "kept"
            if published_at is None or start <= published_at.date() <= end
            else "out_of_range"
        )

    def report(self, *text_columns):
        return [
            self.id
            | pick(post, "fetched_url", "url", *text_columns)
            | {"date_published": parse_utc_datetime(post["date_published"])}
            | pick(post, *COUNTS, "engagement")
            for post in self.kept
        ]

    def kpis(self):
        sums = {
            name: sum(post[name] for post in self.kept)
            for name in [*COUNTS, "engagement"]
        }
        means = {
            name: round(total / len(self.kept) * 10) / 10 if self.kept else None
            for name, total in sums.items()
        }
        totals = {"total_posts": len(self.kept)} | {
            f"total_{name}": sums[name] for name in COUNTS
        }
        return (
            self.id
            | totals
            | {
                f"avg_{name}": means[name]
                for name in ("likes", "comments", "engagement")
            }
        )


@cache
class ExpectedResults:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def table(self, name, *sort_keys):
        """Return a table's rows, deduplicated and sorted by ``sort_keys``."""
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return [
            duplicates[0]
            for _, duplicates in sorted(
                group_rows(rows, itemgetter(*sort_keys)).items()
            )
        ]

    @cached_property
    def fetches(self):
        return self.table("page_fetches", "fetched_at", "fetch_id")

    @cached_property
    def pages(self):
        return [
            (row, Page(row["html"]))
            for row in self.fetches
            if row["http_status"] == 200 and row["html"] is not None
        ]

    @cached_property
    def attempts(self):
        return group_rows(self.fetches, "fetched_url")

    @cached_property
    def responses(self):
        return group_rows(
            self.table("search_responses", "requested_at", "response_id"), "query_text"
        )

    def last_page(self, url, cut_off=datetime.max):
        rows = (
            row for row in reversed(self.attempts[url]) if row["fetched_at"] <= cut_off
        )
        return next(
            (
                row
                for row in rows
                if row["http_status"] == 200 and row["html"] is not None
            ),
            None,
        )

    def answer(self, query, cut_off=datetime.max):
        rows = [
            row
            for row in self.responses[query]
            if row["http_status"] == 200 and row["requested_at"] <= cut_off
        ]
        return parse_strict_json(rows[-1]["body"]) if rows else INVALID

    def hits(self, query, top_n, cut_off=datetime.max):
        """Return (link, formatted URL) pairs for the query's first ``top_n`` search results."""
        results = get_nested(self.answer(query, cut_off), "organic_results")
        url_pairs = (
            [get_nested(result, "link"), get_nested(result, "formattedUrl")]
            for result in (results if kind(results) == "array" else [])
        )
        return [
            [url if kind(url) == "string" else "" for url in pair] for pair in url_pairs
        ][: max(top_n, 0)]

    def discovered(self, company_name, cut_off=datetime.max):
        urls = [
            link or formatted_url
            for link, formatted_url in self.hits(
                f'{COMPANY} "{company_name}"', 6, cut_off
            )
        ]
        return distinct(
            filter(
                None, (extract_slug(url) for url in urls if f"{SITE}/company" in url)
            )
        )

    @cache
    def campaigns(self, horizon=None, reduced=False):
        forms = self.table("campaigns", "submitted_at", "campaign_id")
        return [
            Campaign(
                form,
                self,
                form["submitted_at"] + horizon if horizon else datetime.max,
                reduced,
            )
            for form in forms
        ]

    def keyword_urls(self):
        """Yield (keyword run, post URL) pairs in processing order."""
        for run in self.table("keyword_runs", "started_at", "run_id"):
            queries = [
                f'{POSTS} "{keyword}"'
                for keyword in run["keywords"] or []
                if keyword is not None
            ]
            top_n = 10 if run["top_n"] is None else run["top_n"]
            links = {link for query in queries for link, _ in self.hits(query, top_n)}
            yield from ((run, url) for url in sorted(filter(is_post, links)))

    def page_files(self):
        for file in self.table("saved_files", "file_path"):
            if (
                "/" not in file["file_path"]
                and file["file_path"][-5:].lower() == ".html"
            ):
                yield file, re.sub(
                    "\r\n?", "\n", file["file_bytes"].decode(errors="ignore")
                )

    def master(self):
        return self.table("post_master", "row_no")

    def per_page(self, extract_fields):
        return [
            pick(row, "fetch_id") | extract_fields(row, page)
            for row, page in self.pages
        ]

    def parse_posts(self):
        return self.per_page(
            lambda row, page: pick(row, "fetched_url") | page.record(row["fetched_url"])
        )

    def parse_posts_minimal(self):
        return self.per_page(lambda _, page: page.reduced_record())

    def extract_jsonld(self):
        return [
            pick(row, "fetch_id")
            | {
                "pos": pos,
                "kind": kind(value),
                "recovered": recovered,
                "json_text": json.dumps(value),
            }
            for row, page in self.pages
            for pos, (value, recovered) in enumerate(page.found, 1)
        ]

    def recover_jsonld(self):
        def summarize_recovery(row, page):
            malformed_blocks = [
                block
                for block in page.blocks
                if block and parse_strict_json(block) is INVALID
            ]
            return pick(row, "fetched_url") | {
                "broken_blocks": len(malformed_blocks),
                "recovered_values": sum(recovered for _, recovered in page.found),
                "oversized_blocks": [],
            }

        return [
            row for row in self.per_page(summarize_recovery) if row["broken_blocks"]
        ]

    def select_posting(self):
        return self.per_page(lambda _, page: page.posting_fields())

    def extract_author(self):
        return self.per_page(lambda _, page: page.authors())

    def extract_shared_content(self):
        return self.per_page(
            lambda _, page: pick(page.posting_fields(), "shared_url")
            | {"shared_image": page.shared_image()}
        )

    def parse_counts(self):
        return [
            pick(row, "fetch_id") | counter
            for row, page in self.pages
            for counter in page.counters()
        ]

    def extract_interactions(self):
        return self.per_page(
            lambda _, page: {"counters": len(page.counters())} | page.counted()
        )

    def counts_from_text(self):
        return self.per_page(lambda _, page: page.counts())

    def extract_meta_tags(self):
        return self.per_page(lambda _, page: page.meta_fields())

    def apply_meta_fallbacks(self):
        fallback_chains = {
            "url": ["og_url", "canonical_url", "fetched_url"],
            "title": ["posting_title", "og_title", "page_title"],
            "description": ["posting_description", "og_description"],
        }

        def coalesce_fields(row, page):
            candidates = (
                row
                | page.meta_fields()
                | {
                    f"posting_{name}": value
                    for name, value in page.posting_fields().items()
                }
            )
            for field, chain in fallback_chains.items():
                source = next(
                    (name for name in chain if candidates[name] is not None), None
                )
                yield from [
                    (field, candidates.get(source)),
                    (f"{field}_source", source),
                ]

        return self.per_page(lambda row, page: dict(coalesce_fields(row, page)))

    def collect_images(self):
        return self.per_page(lambda _, page: pick(page.record(), "images"))

    def extract_page_text(self):
        return self.per_page(lambda _, page: {"page_text": page.text})

    def extraction_coverage(self):
        counts_by_day = defaultdict(Counter)
        for row, page in self.pages:
            post = page.record(row["fetched_url"])
            likes_source = page.counts()["likes_source"]
            indicators = {
                "pages": True,
                "with_jsonld": page.values,
                "with_recovered": any(recovered for _, recovered in page.found),
                "with_posting": page.posting_pos,
                "with_author": post["author"],
                "with_date": parse_datetime(post["date_published"]),
                "likes_from_counter": likes_source == "counter",
                "likes_from_text": likes_source == "text",
                "not_post_url": not is_post(post["url"]),
            }
            counts_by_day[row["fetched_at"].date()].update(
                {name: int(bool(value)) for name, value in indicators.items()}
            )
        return [
            {
                "fetch_day": day,
                **counts,
                "posting_share": counts["with_posting"] / counts["pages"],
            }
            for day, counts in counts_by_day.items()
        ]

    def jsonld_schema_drift(self):
        occurrences_by_field = defaultdict(list)
        for row, page in self.pages:
            for field in (
                field
                for value in page.values
                if kind(value) == "object"
                for field in walk_json_paths(value, "$")
            ):
                occurrences_by_field[field].append((row["fetched_at"], row["fetch_id"]))
        return [
            {
                "json_path": path,
                "kind": json_type,
                "occurrences": len(occurrences),
                "pages": len(set(occurrences)),
                "first_seen": min(occurrences)[0],
                "last_seen": max(occurrences)[0],
            }
            for (path, json_type), occurrences in occurrences_by_field.items()
        ]

    def reparse_archive_diff(self):
        for key, (row, page) in {
            record_key(row["fetched_url"]): (row, page) for row, page in self.pages
        }.items():
            parsed_posts = page.record(row["fetched_url"]), page.record(lenient=True)
            for name in ("url", "title", "description", "author", "images"):
                standard_value, folder_value = (
                    (
                        json.dumps(post[name], ensure_ascii=False)
                        if name == "images"
                        else post[name]
                    )
                    for post in parsed_posts
                )
                if standard_value != folder_value:
                    yield {
                        "record_key": key,
                        "field_name": name,
                        "standard_value": standard_value,
                        "folder_value": folder_value,
                    }

    def stream_parse_fetches(self):
        posts_by_fetch_id = {post["fetch_id"]: post for post in self.parse_posts()}
        for row in self.fetches:
            post = posts_by_fetch_id.get(row["fetch_id"], {})
            outcome = (
                "parsed"
                if post
                else {None: "no_answer", 200: "no_body"}.get(
                    row["http_status"], "http_error"
                )
            )
            yield pick(row, "fetch_id", "fetched_url") | {"outcome": outcome} | pick(
                post, *COMMON_COLUMNS[:-1]
            )

    def scan_html_folder(self):
        return [
            {
                "source_file": file["file_path"],
                "size_bytes": len(file["file_bytes"]),
                "html": html,
            }
            for file, html in self.page_files()
        ]

    def parse_saved_pages(self):
        return [
            {"source_file": file["file_path"]} | Page(html).record(lenient=True)
            for file, html in self.page_files()
        ]

    def stream_folder_watch(self):
        mtime_by_path = {
            file["file_path"]: file["modified_at"] for file, _ in self.page_files()
        }
        for key, posts in group_rows(
            self.parse_saved_pages(),
            lambda post: record_key(first_non_empty(post, "url", "source_file")),
        ).items():
            latest_post = max(
                posts,
                key=lambda post: (
                    mtime_by_path[post["source_file"]],
                    post["source_file"],
                ),
            )
            fields = pick(
                latest_post,
                "source_file",
                "url",
                "title",
                "author",
                "likes",
                "comments",
            )
            yield {"record_key": key} | fields | {"files_seen": len(posts)}

    def load_record_files(self):
        text_columns = ["url", "title", "author", "date_published"]
        null_fields = dict.fromkeys(
            [*text_columns, "image_count", *COUNTS, "engagement"]
        )

        def parse_record(record):
            json_types = {kind(get_nested(record, name)) for name in text_columns}
            if (
                kind(record) != "object"
                or json_types - {"string", "null"}
                or kind(record.get("images")) not in ("array", "null")
            ):
                return {"status": "invalid"} | null_fields
            counts = {
                name: parse_stored_count(record.get(name)) or 0 for name in COUNTS
            }
            metrics = (
                {"image_count": len(record.get("images") or [])}
                | counts
                | {"engagement": sum(counts.values())}
            )
            return {"status": "ok"} | pick(record, *text_columns) | metrics

        for file in self.table("record_files", "file_name"):
            content = parse_strict_json(file["json_text"])
            if kind(content) not in ("object", "array"):
                yield pick(file, "file_name") | {
                    "pos": 0,
                    "status": "unreadable",
                } | null_fields
            for pos, record in enumerate(as_list(content), 1):
                yield pick(file, "file_name") | {"pos": pos} | parse_record(record)

    def discover_company_slugs(self):
        names = {
            name
            for campaign in self.campaigns()
            for name in split_terms(campaign.form["names_text"], ",")
        }
        return [
            {"company_name": name, "pos": pos, "slug": slug}
            for name in names
            for pos, slug in enumerate(self.discovered(name), 1)
        ]

    def resolve_company_slugs(self):
        return [
            run.id
            | {
                "pos": pos,
                "slug": slug,
                "origin": "typed" if pos <= len(run.typed) else "discovered",
            }
            for run in self.campaigns()
            for pos, slug in enumerate(run.slugs, 1)
        ]

    def expand_event_queries(self, mode="event"):
        runs = [run for run in self.campaigns() if run.mode == mode]
        return [
            run.id | {"query_pos": pos, "query_text": query}
            for run in runs
            for pos, query in enumerate(run.found, 1)
        ]

    def expand_company_queries(self):
        return self.expand_event_queries("company")

    def campaign_candidates(self):
        return [
            run.id | {"url": url, "seq": seq}
            for run in self.campaigns()
            for seq, url in enumerate(run.candidates, 1)
        ]

    def attach_pages(self):
        for candidate in self.campaign_candidates():
            attempt_count = len(self.attempts[candidate["url"]])
            page = self.last_page(candidate["url"])
            fetch_state = {
                "status": (
                    "fetched" if page else "failed" if attempt_count else "missing"
                ),
                "attempts": attempt_count,
            }
            size = {"html_bytes": len(page["html"].encode()) if page else None}
            yield (
                pick(candidate, "campaign_id", "url")
                | fetch_state
                | pick(page or {}, "fetch_id", "fetched_at")
                | size
            )

    def refetch_queue(self):
        run_counts_by_url = Counter(
            [row["url"] for row in self.campaign_candidates()]
            + [url for _, url in self.keyword_urls()]
        )
        for url, run_count in run_counts_by_url.items():
            attempts = self.attempts[url]
            last_page_at = get_nested(self.last_page(url), "fetched_at")
            if last_page_at is None or self.fetches[-1][
                "fetched_at"
            ] - last_page_at > timedelta(days=30):
                reason = (
                    "stale"
                    if last_page_at
                    else "failed" if attempts else "never_fetched"
                )
                fetch_state = {
                    "last_status": get_nested(attempts[-1:], 0, "http_status"),
                    "last_page_at": last_page_at,
                }
                yield {
                    "url": url,
                    "reason": reason,
                    "wanted_by": run_count,
                    "attempts": len(attempts),
                } | fetch_state

    def label_outcomes(self):
        for run in self.campaigns():
            for url, outcome in run.outcomes.items():
                post = run.posts[url]
                preview = (
                    post["title"] or (post["content"] or "")[:120]
                    if outcome == "kept"
                    else None
                )
                yield run.id | {
                    "url": url,
                    "outcome": outcome,
                    "post_url": get_nested(post, "url"),
                    "preview": preview,
                }

    def campaign_report(self):
        return [
            row for run in self.campaigns() for row in run.report("title", "author")
        ]

    def campaign_report_with_reposts(self):
        return [
            row for run in self.campaigns(reduced=True) for row in run.report("title")
        ]

    def campaign_kpis(self):
        return [run.kpis() for run in self.campaigns()]

    def campaign_kpis_as_of(self):
        return [run.kpis() for run in self.campaigns(horizon=timedelta(hours=24))]

    def run_counts(self):
        for run in self.campaigns():
            failed_queries = [
                query for query in run.found if kind(self.answer(query)) != "object"
            ]
            stages = {
                "queries_built": run.found,
                "queries_failed": failed_queries,
                "urls_pasted": run.pasted,
                "candidates": run.candidates,
            }
            outcome_counts = Counter(run.outcomes.values())
            yield (
                run.id
                | {name: len(items) for name, items in stages.items()}
                | {name: outcome_counts[name] for name in OUTCOMES}
            )

    def empty_campaigns(self):
        for run in self.campaigns():
            if not run.kept:
                no_query = run.mode in ("event", "company") and not run.found
                yield run.id | {
                    "flag": (
                        "no_query"
                        if no_query
                        else "no_post" if run.candidates else "no_url"
                    )
                }

    def query_yield(self):
        for run in self.campaigns():
            urls_per_query = list(run.found.values())
            for index, (query, urls) in enumerate(run.found.items()):
                accepted_urls = {url for url in urls if run.outcomes[url] == "kept"}
                first_seen_urls = accepted_urls.difference(*urls_per_query[:index])
                urls_by_metric = {
                    "urls_found": urls,
                    "urls_kept": accepted_urls,
                    "urls_first": first_seen_urls,
                    "urls_only": first_seen_urls.difference(
                        *urls_per_query[index + 1 :]
                    ),
                }
                yield (
                    run.id
                    | {"query_pos": index + 1, "query_text": query}
                    | {name: len(items) for name, items in urls_by_metric.items()}
                )

    def folder_records(self):
        return [post | {"writer": "folder"} for post in self.parse_saved_pages()]

    def keyword_records(self):
        for run, url in self.keyword_urls():
            if page := self.last_page(url):
                lineage = {
                    "run_id": run["run_id"],
                    "fetched_url": url,
                    "source_file": f"html_temp/{record_key(url)}.html",
                }
                yield Page(page["html"]).record(url) | lineage | {"writer": "keyword"}

    def campaign_records(self):
        return [post for run in self.campaigns() for post in run.kept]

    def folder_ingest(self):
        return upsert_records(self.master(), self.folder_records())

    def keyword_ingest(self):
        return upsert_records(self.master(), self.keyword_records())

    def campaign_master_update(self):
        return upsert_records(self.master(), self.campaign_records())

    def shared_master_refresh(self):
        return upsert_records(
            self.master(),
            [*self.folder_records(), *self.keyword_records(), *self.campaign_records()],
        )

    def campaign_downloads(self):
        for run in self.campaigns():
            for seq, (row, post) in enumerate(
                zip(run.report("title", "author"), run.kept), 1
            ):
                yield (
                    run.id
                    | {"seq": seq}
                    | pick(
                        row,
                        "url",
                        "title",
                        "author",
                        "date_published",
                        *COUNTS,
                        "engagement",
                    )
                    | pick(post, "fetched_url", "content", "images")
                    | {"jsonld_values": len(post["raw_jsonld"])}
                )

    def run_summaries(self):
        url_counts = Counter(run["run_id"] for run, _ in self.keyword_urls())
        records_by_run = group_rows(self.keyword_records(), "run_id")
        funnels = {row["campaign_id"]: row for row in self.run_counts()}
        runs = [("folder", 0, 0, 0, self.folder_records())]
        for run_id in (
            run["run_id"] for run in self.table("keyword_runs", "started_at", "run_id")
        ):
            runs.append(
                (
                    "keyword",
                    run_id,
                    url_counts[run_id] - len(records_by_run[run_id]),
                    0,
                    records_by_run[run_id],
                )
            )
        for run in self.campaigns():
            funnel = funnels[run.form["campaign_id"]]
            filtered_count = funnel["not_company"] + funnel["out_of_range"]
            runs.append(
                (
                    "campaign",
                    funnel["campaign_id"],
                    funnel["failed"],
                    filtered_count,
                    run.kept,
                )
            )
        master = self.master()
        for job, run_id, failed_count, filtered_count, records in runs:
            previous_master, master = master, upsert_records(master, records)
            existing_urls = {row["url"] for row in previous_master} - {None}
            yield {
                "job": job,
                "run_id": run_id,
                "found": failed_count + filtered_count + len(records),
                "failed": failed_count,
                "filtered": filtered_count,
                "processed": len(records),
                "rows_added": len(master) - len(previous_master),
                "rows_updated": len(existing_urls & {row["url"] for row in records}),
                "master_rows": len(master),
            }

    def keyed_pages(self):
        """Return (record key, fetch) pairs for successful fetches with an HTML body, oldest first."""
        pages = sorted(
            (row for row, _ in self.pages), key=itemgetter("fetched_at", "fetch_id")
        )
        return [(record_key(row["fetched_url"]), row) for row in pages]

    def keyed_records(self):
        """Yield (record key, record) pairs for persisted keyword and folder records, oldest first."""
        for row in self.table("post_records", "parsed_at", "record_id"):
            key_source_by_writer = {
                "keyword": row["fetched_url"],
                "folder": row["url"] or row["source_file"],
            }
            if key_source := key_source_by_writer.get(row["writer"]):
                yield record_key(key_source), row

    def mergeable_records(self):
        records = self.table("post_records", "parsed_at", "record_id")
        return [row for row in records if row["writer"] in COLUMNS_BY_WRITER]

    def lookup_master_sources(self):
        pages_by_key = dict(self.keyed_pages())
        records_by_key = dict(self.keyed_records())
        for row in self.master():
            file_match = re.fullmatch(
                r"(?s)html_temp/(.*)\.html", row["source_file"] or ""
            )
            url = row["fetched_url"] or row["url"]
            key = file_match[1] if file_match else record_key(url) if url else None
            page = pages_by_key.get(key)
            record = records_by_key.get(key)
            yield (
                {
                    "row_no": row["row_no"],
                    "record_key": key,
                    "fetch_id": page and page["fetch_id"],
                }
                | {"html_sha256": page and sha256(page["html"].encode()).hexdigest()}
                | pick(record or {}, "record_id", "title", "likes")
                | {"jsonld_values": record and len(record["raw_jsonld"])}
            )

    def repair_master(self):
        records = self.mergeable_records()
        original_rows = {row["row_no"]: row for row in self.master()}
        records_by_url = group_rows(reversed(records), "url")
        first_row_by_url = {
            row["url"]: row for row in reversed(upsert_records(self.master(), records))
        }
        columns = [
            "title",
            "author",
            "content",
            "description",
            "date_published",
            "likes",
            "comments",
        ]
        for (url, row), column in product(first_row_by_url.items(), columns):
            sources = [
                record
                for record in records_by_url[url]
                if column in COLUMNS_BY_WRITER[record["writer"]]
            ]
            sources = [
                source
                for source in [*sources, original_rows.get(row["row_no"], {})]
                if source.get(column)
            ]
            if is_post(url or "") and not row[column] and sources:
                yield {
                    "url": url,
                    "column_name": column,
                    "row_no": row["row_no"],
                    "restored_value": str(sources[0][column]),
                    "record_id": sources[0].get("record_id"),
                }

    def monthly_master_merge(self):
        records, master = self.mergeable_records(), self.master()
        for month, batch in group_rows(
            records, lambda row: row["parsed_at"].date().replace(day=1)
        ).items():
            previous_master, master = master, upsert_records(master, batch)
            yield {
                "month_start": month,
                "records": len(batch),
                "rows_added": len(master) - len(previous_master),
                "rows_updated": len(
                    (
                        {row["url"] for row in previous_master}
                        & {row["url"] for row in batch}
                    )
                    - {None}
                ),
                "master_rows": len(master),
                "total_likes": sum(row["likes"] or 0 for row in master),
            }

    def refresh_campaign_reports(self):
        forms = self.table("campaigns", "submitted_at", "campaign_id")
        timestamps = [form["submitted_at"] for form in forms] + [
            row["fetched_at"] for row in self.fetches
        ]
        timestamps += [
            row["requested_at"] for row in self.table("search_responses", "response_id")
        ]
        value_columns = [
            "url",
            "title",
            "author",
            "date_published",
            *COUNTS,
            "engagement",
        ]
        previous_snapshot = {}
        for month in sorted({ts.date().replace(day=1) for ts in timestamps}):
            cut_off = max(ts for ts in timestamps if ts.date().replace(day=1) == month)
            runs = [
                Campaign(form, self, cut_off, False)
                for form in forms
                if form["submitted_at"] <= cut_off
            ]
            rows = (row for run in runs for row in run.report("title", "author"))
            current_snapshot = {
                (row["campaign_id"], row["fetched_url"]): row for row in rows
            }
            for key in previous_snapshot.keys() | current_snapshot.keys():
                old_row = previous_snapshot.get(key, {})
                new_row = current_snapshot.get(key, {})
                if old_row != new_row:
                    yield (
                        {
                            "month_start": month,
                            "campaign_id": key[0],
                            "fetched_url": key[1],
                        }
                        | {
                            "change_kind": (
                                "changed"
                                if old_row and new_row
                                else "added" if new_row else "removed"
                            )
                        }
                        | pick(new_row, *value_columns)
                        | {"previous_engagement": old_row.get("engagement")}
                    )
            previous_snapshot = current_snapshot

    def rebuild_master_from_files(self):
        def string_or_none(value):
            return value if kind(value) == "string" else None

        records = [
            (file["file_name"], pos, record)
            for file in self.table("record_files", "modified_at", "file_name")
            for pos, record in enumerate(
                as_list(parse_strict_json(file["json_text"])), 1
            )
            if kind(record) == "object"
        ]
        for versions in group_rows(
            records, lambda entry: string_or_none(entry[2].get("url")) or entry[:2]
        ).values():
            file_name, pos, record = versions[-1]
            yield (
                {
                    "file_name": file_name,
                    "pos": pos,
                    "url": string_or_none(record.get("url")) or None,
                    "records": len(versions),
                }
                | {
                    field: string_or_none(record.get(field))
                    for field in ("title", "author", "content", "date_published")
                }
                | {
                    field: parse_stored_count(record.get(field))
                    for field in ("likes", "comments")
                }
                | {"record_json": json.dumps(record)}
            )

    def plan_searches(self):
        requests_by_query = defaultdict(list)
        for run in self.campaigns():
            for query, hit_limit in run.wanted:
                requests_by_query[query].append(
                    (("campaign", run.form["campaign_id"]), hit_limit)
                )
        for run in self.table("keyword_runs", "run_id"):
            for keyword in set(run["keywords"] or []) - {None}:
                requests_by_query[f'{POSTS} "{keyword}"'].append(
                    (run["run_id"], 10 if run["top_n"] is None else run["top_n"])
                )
        timestamps = [
            row["requested_at"] for row in self.table("search_responses", "response_id")
        ]
        for query, requests in requests_by_query.items():
            attempts = self.responses[query]
            answered_at = max(
                (row["requested_at"] for row in attempts if row["http_status"] == 200),
                default=None,
            )
            if answered_at is None:
                reason = "failed" if attempts else "never_asked"
            elif kind(self.answer(query)) != "object":
                reason = "unreadable"
            elif max(timestamps) - answered_at > timedelta(hours=720):
                reason = "stale"
            else:
                continue
            run_keys, hit_limit = zip(*requests)
            planned_search = {
                "query_text": query,
                "reason": reason,
                "wanted_by": len(set(run_keys)),
                "hits_wanted": max(hit_limit),
            }
            yield planned_search | {
                "attempts": len(attempts),
                "answered_at": answered_at,
            }
