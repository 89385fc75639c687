"""Column expressions shared by the operators (all JVM-side built-ins)."""

from clickweave.functions.dates import date_time, path_day, strict_date
from clickweave.functions.fields import (field, field_at, is_blank, last_field, tokens)
from clickweave.functions.net import ipv4_to_long
from clickweave.functions.urls import (after_first, deep_clean, enable_charset_decoding,
                                       form_decode, form_encode, page_key, param_value,
                                       trim_ascii, url_host, url_path)

__all__ = [
    "after_first", "date_time", "deep_clean", "enable_charset_decoding", "field", "field_at",
    "form_decode", "form_encode", "ipv4_to_long", "is_blank", "last_field", "page_key",
    "param_value", "path_day", "strict_date", "tokens", "trim_ascii",
    "url_host", "url_path",
]
