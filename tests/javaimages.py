"""Pictures written and read by Java's image library, as a second opinion on the decoders."""

import numpy as np

from mirrorscan.functions.png import decode_png


def _read(jvm, content: bytes):
    return jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))


def _redrawn(jvm, image, kind: str):
    drawn = jvm.java.awt.image.BufferedImage(image.getWidth(), image.getHeight(), getattr(jvm.java.awt.image.BufferedImage, kind))
    graphics = drawn.createGraphics()
    graphics.drawImage(image, 0, 0, None)
    graphics.dispose()
    return drawn


def convert(spark, content: bytes, form: str, kind: str, progressive: bool = False, quality: float | None = None) -> bytes:
    """A picture file as another file of format ``form``, drawn to Java's image type ``kind``."""
    jvm = spark._jvm
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName(form).next()
    settings, modes = writer.getDefaultWriteParam(), jvm.javax.imageio.ImageWriteParam
    settings.setProgressiveMode(modes.MODE_DEFAULT if progressive else modes.MODE_DISABLED)
    if quality is not None:
        settings.setCompressionMode(modes.MODE_EXPLICIT)
        settings.setCompressionQuality(quality)
    out = jvm.java.io.ByteArrayOutputStream()
    stream = jvm.javax.imageio.ImageIO.createImageOutputStream(out)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(_redrawn(jvm, _read(jvm, content), kind), None, None), settings)
    stream.close()
    return bytes(out.toByteArray())


def pixels(spark, content: bytes) -> np.ndarray:
    """The (height, width, 3) colours that Java decodes."""
    jvm = spark._jvm
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(_redrawn(jvm, _read(jvm, content), "TYPE_3BYTE_BGR"), "png", out)
    return decode_png(bytes(out.toByteArray())).pixels
