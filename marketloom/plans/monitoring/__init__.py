"""Load monitoring reports covering requests, landed data, failures and changes."""
