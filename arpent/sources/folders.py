"""SQL expressions that extract partition values and file names from input file URIs."""


def _url_decode_sql(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"


def partition_value_sql(file_path: str, column: str) -> str:
    """Build SQL for a ``column=value`` partition's raw string, or null. Partition discovery casts '01' to a number."""
    encoded_value = f"nullif(regexp_extract({file_path}, '.*/{column}=([^/]+)/'), '')"
    # Decode twice: the value is escaped once in the folder name and again in the URI.
    return f"replace({_url_decode_sql(_url_decode_sql(encoded_value))}, '__HIVE_DEFAULT_PARTITION__')"


def file_name_sql(file_path: str) -> str:
    """Build SQL for the ``file_name=`` partition value, falling back to the file's basename."""
    basename = _url_decode_sql(f"substring_index({file_path}, '/', -1)")
    return f"coalesce({partition_value_sql(file_path, 'file_name')}, {basename})"
