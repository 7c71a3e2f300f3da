"""Subcommand registration, shared CLI options, and parsing of source and sink addresses."""

import argparse
from collections.abc import Callable
from datetime import date, datetime
from typing import Any
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators.cohorts import AgeRange
from shoptide.sinks.hash_store import HashStore, RedisHashStore, open_folder_hash_store
from shoptide.sources.schemas import VISITS
from shoptide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Topic,
    read_parquet_stream,
    read_socket_stream,
    read_text_stream,
)

Command = Callable[[SparkSession, argparse.Namespace], None]
Option = tuple[str, dict[str, Any]]


class CommandRegistry:
    """Registers functions as subcommands, using their names as command names and their docstrings as help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[Command, tuple[Option, ...]]] = []

    def declare(self, *options: Option) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._declared.append((command, options))
            return command

        return register

    def add_to(self, subparsers: Any) -> None:
        for command, options in self._declared:
            name = command.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)
            parser.set_defaults(run=command)


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"required": True, "help": help_text, **kwargs}


def optional_option(
    flag: str, help_text: str, default: Any = None, **kwargs: Any
) -> Option:
    full_help = help_text if default is None else f"{help_text} (default: %(default)s)"
    return flag, {"default": default, "help": full_help, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    return flag, {"action": "store_true", "help": help_text}


def iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def utc_time(text: str) -> str:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").isoformat(sep=" ")


def topic_at(address: str) -> Topic:
    """Parse ``kafka://host:port[,host:port]/topic[?option=value]`` or ``folder[?option=value]`` into a topic."""
    url = urlsplit(address)
    name = url.path.rstrip("/").rpartition("/")[2]
    if url.scheme == "kafka":
        return KafkaTopic(name, url.netloc, dict(parse_qsl(url.query)))
    return FolderTopic(name, address.partition("?")[0], **_numbers(url.query))


def read_line_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream lines from ``socket://host:port`` or from the text files in ``folder[?files_per_batch=n]``."""
    url = urlsplit(address)
    if url.scheme == "socket":
        return read_socket_stream(spark, url.hostname, url.port)
    return read_text_stream(spark, address.partition("?")[0], **_numbers(url.query))


def read_visit_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream visits from the Parquet files in ``folder[?files_per_batch=n]``."""
    path, _, query_string = address.partition("?")
    return read_parquet_stream(spark, path, VISITS, **_numbers(query_string))


def open_hash_store(spark: SparkSession, address: str) -> HashStore:
    """Open the hash store at ``redis://host:port`` or at a directory path."""
    if urlsplit(address).scheme in ("redis", "rediss"):
        return RedisHashStore.from_url(address)
    return open_folder_hash_store(spark, address)


def _numbers(query_string: str) -> dict[str, int]:
    return {name: int(value) for name, value in parse_qsl(query_string)}


TOPIC_OPTION = required_option(
    "--topic", "kafka://host:port/name, or a folder", type=topic_at
)
USERS_TABLE_OPTION = optional_option(
    "--users", "catalog table of the users", "user_info"
)
AGES_OPTION = optional_option(
    "--ages",
    "the cohort's ages",
    (AgeRange.youngest, AgeRange.oldest),
    nargs=2,
    type=int,
    metavar=("FROM", "TO"),
)
LENGTH_OPTION = optional_option("--length", "length of the top list", 10, type=int)
OUTPUT_OPTION = required_option("--output", "folder of the result")
