from cotejo.cli import discover_commands, main
from cotejo.llm import queries

if __name__ == "__main__":
    main(offered=discover_commands([queries]))
