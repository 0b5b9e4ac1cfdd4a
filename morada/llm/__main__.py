"""Run one corpus job from the command line."""

from morada.cli import main
from morada.llm import jobs

main(modules=[jobs])
