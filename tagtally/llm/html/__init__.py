"""Extract the visible text of web pages, formatted as a text browser would render it."""
