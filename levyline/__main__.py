"""Entry point for ``python -m levyline``."""

from levyline.cli import main

if __name__ == "__main__":
    main()
