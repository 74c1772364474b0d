"""Entry point for ``python -m formtide``."""

from formtide.cli import main

main()
