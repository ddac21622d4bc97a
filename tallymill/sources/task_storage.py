"""Filesystem access for Python code running inside Spark tasks."""

from urllib.parse import quote, urlsplit

from pyarrow import fs as arrow_fs


def resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and the path within it.

    The path must include a scheme (see `filesystem.qualify_path`), or a task would treat it as executor-local.
    """
    scheme = urlsplit(path).scheme
    if not scheme:
        raise ValueError(f"{path} does not say which file system it is on")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path.removeprefix("file://").removeprefix(
            "file:"
        )
    return arrow_fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
