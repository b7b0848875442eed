"""CLI entry point for `python -m instep` and `spark-submit instep/__main__.py`."""

from instep.cli import main

if __name__ == "__main__":
    main()
