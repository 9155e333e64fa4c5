"""URL-based allow/block filtering of web pages."""
