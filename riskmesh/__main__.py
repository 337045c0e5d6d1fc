"""Entry point for `python -m riskmesh` and `spark-submit`."""

from riskmesh.cli import main

if __name__ == "__main__":
    main()
