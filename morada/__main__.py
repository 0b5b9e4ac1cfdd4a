"""Entry point of `python -m morada`."""

from morada.cli import main

main()
