"""Spark reader and writer options for JSON and CSV."""

# JSON Lines: timestamps keep fractional seconds and default to UTC, and string length is unrestricted.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX]",
    "maxStringLen": str(2**31 - 1),
}

# RFC 4180 CSV: a header row, and quoted fields that may contain line breaks and doubled quotes.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"'}
