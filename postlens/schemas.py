"""Schema definitions, as mappings from column name to Spark type. Timestamps are UTC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

POST_SCHEMA: Schema = {
    "url": "string",
    "title": "string",
    "description": "string",
    "content": "string",
    "likes": "bigint",
    "comments": "bigint",
    "author": "string",
    "date_published": "string",
    "images": "array<string>",
    "shared_url": "string",
    "raw_jsonld": "array<string>",
    "source_file": "string",
    "fetched_url": "string",
    "reposts": "bigint",
}

LOGGED_POST_SCHEMA: Schema = {
    "record_id": "bigint",
    "batch_id": "bigint",
    "writer": "string",
    "parsed_at": "timestamp_ntz",
    **POST_SCHEMA,
}

MASTER_SCHEMA: Schema = {
    "row_no": "bigint",
    "url": "string",
    "title": "string",
    "author": "string",
    "content": "string",
    "likes": "bigint",
    "comments": "bigint",
    "date_published": "string",
    "images": "string",
    "shared_url": "string",
    "description": "string",
    "source_file": "string",
    "raw_jsonld_present": "boolean",
    "reposts": "bigint",
    "fetched_url": "string",
}

REPORT_SCHEMA: Schema = {
    "url": "string",
    "title": "string",
    "author": "string",
    "date_published": "timestamp_ntz",
    "likes": "bigint",
    "comments": "bigint",
    "reposts": "bigint",
    "engagement": "bigint",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "campaigns": {
        "campaign_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "search_mode": "string",
        "keywords_text": "string",
        "companies_text": "string",
        "urls_text": "string",
        "only_company": "boolean",
        "names_text": "string",
        "slugs_text": "string",
        "start_date": "date",
        "end_date": "date",
        "top_n": "int",
    },
    "keyword_runs": {
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "keywords": "array<string>",
        "top_n": "int",
    },
    "search_responses": {
        "response_id": "bigint",
        "query_text": "string",
        "requested_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "page_fetches": {
        "fetch_id": "bigint",
        "fetched_url": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
    "saved_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "post_records": LOGGED_POST_SCHEMA,
    "post_master": MASTER_SCHEMA,
    "record_files": {
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "json_text": "string",
    },
    "tracked_companies": {
        "company_id": "bigint",
        "company_name": "string",
        "slug": "string",
        "sector": "string",
    },
    "tracked_keywords": {"keyword_id": "bigint", "keyword": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
