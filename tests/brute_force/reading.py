"""Reference parser for a single HTML page, using only the standard library."""

import json
import math
import re
from datetime import UTC, datetime
from functools import cache
from html.parser import HTMLParser

INVALID = object()
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def kind(value):
    return JSON_TYPE_NAMES.get(type(value), "null")


def get_nested(value, *path):
    """Return the value at a path of keys and indexes, or None if the path does not exist."""
    for key in path:
        container = dict(enumerate(value)) if isinstance(value, list) else value
        value = container.get(key) if isinstance(container, dict) else None
    return value


def first_non_empty(obj, *keys):
    """Return the first truthy value among the given keys, or None."""
    return next(filter(None, (get_nested(obj, key) for key in keys)), None)


def as_text(value):
    if value and kind(value) != "string":
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return value or None


def to_int64_or_none(number):
    return int(number) if math.isfinite(number) and -(2**63) <= number < 2**63 else None


def count_value(raw):
    if kind(raw) != "string":
        return to_int64_or_none(raw) if kind(raw) == "number" else None
    cleaned = re.sub("[,\xa0]", "", raw.strip())
    if match := re.fullmatch(
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([km]?)", cleaned, re.ASCII | re.IGNORECASE
    ):
        return to_int64_or_none(
            float(match[1]) * {"": 1, "k": 10**3, "m": 10**6}[match[2].lower()]
        )
    digit_groups = (
        [] if re.fullmatch("[0-9.]+[KkMm]?", cleaned) else re.findall("[0-9]+", cleaned)
    )
    return to_int64_or_none(int(digit_groups[0])) if digit_groups else None


def parse_datetime(text):
    """Parse an ISO 8601 date or timestamp, returning None if it is invalid or in an unsupported format."""
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_utc_datetime(text):
    parsed = parse_datetime(text)
    return (
        parsed.astimezone(UTC).replace(tzinfo=None)
        if parsed and parsed.tzinfo
        else parsed
    )


def as_list(value):
    return {"object": [value], "array": value}.get(kind(value), [])


class TokenizedPage(HTMLParser):
    """An HTML page tokenized into [tag, attributes, text up to the next markup] entries."""

    def __init__(self, html):
        super().__init__()
        self.entries = [[None, {}, ""]]
        self.feed(html)
        self.feed(f"</{self.cdata_elem}>" if self.cdata_elem else "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.entries.append([tag, {name: value or "" for name, value in attrs}, ""])

    def handle_data(self, data):
        self.entries[-1][2] += data

    def handle_endtag(self, _):
        self.entries.append([None, {}, ""])

    handle_comment = handle_decl = handle_pi = unknown_decl = handle_endtag


@cache
class Page:
    def __init__(self, html):
        self.entries = TokenizedPage(html).entries
        self.blocks = [
            text.strip()
            for tag, attributes, text in self.entries
            if (tag, attributes.get("type")) == ("script", "application/ld+json")
        ]
        self.found = [pair for block in self.blocks for pair in self._values_of(block)]
        self.values = [value for value, _ in self.found]
        posting_positions = [
            pos
            for pos, value in enumerate(self.values, 1)
            if self._describes_post(value)
        ]
        self.posting_pos = min(posting_positions, default=None)
        self.posting = (
            self.values[posting_positions[0] - 1] if posting_positions else None
        )
        visible_texts = (
            text.strip()
            for tag, _, text in self.entries
            if tag not in ("script", "style")
        )
        self.text = " ".join(filter(None, visible_texts))

    @staticmethod
    def _values_of(block):
        parsed = parse_strict_json(block)
        if parsed is not INVALID:
            return [
                (value, False)
                for value in (parsed if kind(parsed) == "array" else [parsed])
            ]
        fragments = map(parse_strict_json, re.split(r"(?<=})\s*(?={)", block))
        return [(value, True) for value in fragments if value is not INVALID]

    @staticmethod
    def type_of(obj):
        declared_type = first_non_empty(obj, "@type", "type")
        if kind(declared_type) == "array":
            declared_type = " ".join(
                name for name in declared_type if kind(name) == "string"
            )
        return as_text(declared_type)

    def _describes_post(self, value):
        return kind(value) == "object" and (
            value.keys() & {"articleBody", "interactionStatistic"}
            or re.search("SocialMediaPosting|VideoObject", self.type_of(value) or "")
        )

    def tags(self, name):
        return [attributes for tag, attributes, _ in self.entries if tag == name]

    def meta(self, attribute, value):
        return as_text(
            get_nested(
                [tag for tag in self.tags("meta") if tag.get(attribute) == value],
                0,
                "content",
            )
        )

    def meta_fields(self, lenient=False):
        canonical_links = [
            tag
            for tag in self.tags("link")
            if "canonical" in tag.get("rel", "").split()
        ]
        open_graph = {
            f"og_{name}": self.meta("property", f"og:{name}")
            or (self.meta("name", f"og:{name}") if lenient else None)
            for name in ("title", "description", "url", "image")
        }
        return open_graph | {
            "meta_description": self.meta("name", "description"),
            "canonical_url": as_text(get_nested(canonical_links, 0, "href")),
            "page_title": as_text(
                get_nested([text for tag, _, text in self.entries if tag == "title"], 0)
            ),
        }

    def posting_fields(self):
        keys_by_field = {
            "content": ("articleBody", "headline"),
            "title": ("headline", "name"),
            "description": ("description",),
            "raw_date": ("datePublished", "uploadDate"),
        }
        return {
            "posting_pos": self.posting_pos,
            "posting_type": self.type_of(self.posting),
            **{
                name: as_text(first_non_empty(self.posting, *keys))
                for name, keys in keys_by_field.items()
            },
            "shared_url": as_text(get_nested(self.posting, "sharedContent", "url")),
        }

    def authors(self):
        key = next(
            (
                key
                for key in ("author", "creator", "publisher")
                if get_nested(self.posting, key)
            ),
            None,
        )
        byline = get_nested(self.posting, key)
        author_by_type = {
            "object": first_non_empty(byline, "name", "url"),
            "string": byline,
            "array": get_nested(byline, 0, "name"),
        }
        author = as_text(author_by_type.get(kind(byline)))
        first_item = get_nested(byline, 0)
        lenient_author = (
            as_text(str(first_item))
            if kind(first_item) in ("string", "number")
            else author
        )
        return {"byline_key": key, "author": author, "folder_author": lenient_author}

    def counters(self):
        items = as_list(
            first_non_empty(
                self.posting, "interactionStatistic", "interactionStatistics"
            )
        )
        return [
            {
                "counter_pos": pos,
                "kind": next(
                    (
                        keyword
                        for keyword in ("like", "comment")
                        if keyword in self._label(item)
                    ),
                    "other",
                ),
                "count_value": count_value(
                    first_non_empty(item, "userInteractionCount")
                    or get_nested(item, "interactionCount")
                ),
            }
            for pos, item in enumerate(items, 1)
            if kind(item) == "object"
        ]

    @staticmethod
    def _label(counter):
        return (as_text(get_nested(counter, "interactionType")) or "").lower()

    def counted(self):
        counts_by_kind = {
            counter["kind"]: counter["count_value"] for counter in self.counters()
        }
        return {
            "likes": counts_by_kind.get("like"),
            "comments": counts_by_kind.get("comment"),
        }

    def counts(self):
        fields = {}
        for name, jsonld_count in self.counted().items():
            text_count = count_value(
                get_nested(
                    re.findall(rf"([0-9,.]+[KkMm]?)\s+{name}?(?!\w)", self.text), 0
                )
            )
            candidates = [
                (value, source)
                for value, source in [(jsonld_count, "counter"), (text_count, "text")]
                if value is not None
            ]
            fields[name], fields[f"{name}_source"] = get_nested(candidates, 0) or (
                None,
                "none",
            )
        return fields

    def shared_image(self):
        return as_text(
            get_nested(
                first_non_empty(
                    get_nested(self.posting, "sharedContent"), "image", "thumbnail"
                ),
                "url",
            )
        )

    def record(self, fetched_url=None, lenient=False):
        meta = self.meta_fields(lenient)
        posting_fields = self.posting_fields()
        counts = self.counts()
        posting_images = (
            get_nested(self.posting, key)
            for key in ("thumbnailUrl", "image", "thumbnail", "thumbnailImage")
        )
        images = [
            *(
                image if kind(image) == "string" else as_text(get_nested(image, "url"))
                for image in posting_images
            ),
            self.shared_image(),
            meta["og_image"],
            *(tag["src"] for tag in self.tags("img") if len(tag.get("src", "")) > 20),
        ]
        published_at = parse_datetime(posting_fields["raw_date"])
        return {
            "url": first_non_empty(meta, "og_url", "canonical_url") or fetched_url,
            "title": posting_fields["title"]
            or first_non_empty(meta, "og_title", "page_title"),
            "description": posting_fields["description"]
            or first_non_empty(meta, "og_description", lenient and "meta_description"),
            "content": posting_fields["content"],
            "likes": counts["likes"],
            "comments": counts["comments"],
            "author": self.authors()["folder_author" if lenient else "author"],
            "date_published": (
                published_at.isoformat() if published_at else posting_fields["raw_date"]
            ),
            "images": [image for image in dict.fromkeys(images) if image is not None],
            "shared_url": posting_fields["shared_url"],
            "raw_jsonld": [json.dumps(value) for value in self.values],
        }

    def whole_objects(self):
        return [
            value
            for value in map(parse_strict_json, self.blocks)
            if kind(value) == "object"
        ]

    def reduced_record(self):
        """Extract the reduced record in document order, keeping the last value assigned to each field."""
        assignments = []
        for obj in self.whole_objects():
            key_by_field = {
                "content": "articleBody",
                "title": "headline",
                "date_published": "datePublished",
            }
            if obj.get("articleBody"):
                assignments += [
                    (name, as_text(obj[key]))
                    for name, key in key_by_field.items()
                    if obj.get(key)
                ]
            assignments += self._plain_counts(obj)
        null_fields = dict.fromkeys(
            ["title", "content", "date_published", "likes", "comments", "reposts"]
        )
        return (
            {"url": self.meta_fields()["canonical_url"]}
            | null_fields
            | dict(assignments)
        )

    def _plain_counts(self, obj):
        patterns = {"likes": "like", "comments": "comment", "reposts": "share|resha"}
        for item in as_list(obj.get("interactionStatistic")):
            matched_fields = [
                name
                for name, pattern in patterns.items()
                if re.search(pattern, self._label(item))
            ]
            raw = first_non_empty(item, "userInteractionCount") or 0
            if kind(raw) == "string" and re.fullmatch("[+-]?[0-9]+", raw.strip()):
                raw = int(raw.strip())
            count = to_int64_or_none(raw) if kind(raw) == "number" else None
            if kind(item) != "object" or (matched_fields and count is None):
                return
            yield from ((name, count) for name in matched_fields)
