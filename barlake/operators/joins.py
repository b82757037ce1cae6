"""Lookups and restrictions against small reference sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import clean_text

# Broker result codes: absolute code -> (symbol, message), as the broker
# client documents them.  Negative codes in logs look up their absolute value.
ERROR_CODES = [
    (0, "OP_ERR_000", "정상처리"),
    (10, "OP_ERR_010", "실패"),
    (11, "OP_ERR_011", "조건번호 없슴"),
    (12, "OP_ERR_012", "조건번호와 조건식 불일치"),
    (13, "OP_ERR_013", "조건검색 조회요청 초과"),
    (100, "OP_ERR_100", "사용자정보교환 실패"),
    (101, "OP_ERR_101", "서버 접속 실패"),
    (102, "OP_ERR_102", "버전처리 실패"),
    (103, "OP_ERR_103", "개인방화벽 실패"),
    (104, "OP_ERR_104", "메모리 보호실패"),
    (105, "OP_ERR_105", "함수입력값 오류"),
    (106, "OP_ERR_106", "통신연결 종료"),
    (107, "OP_ERR_107", "보안모듈 오류"),
    (108, "OP_ERR_108", "공인인증 로그인 필요"),
    (200, "OP_ERR_200", "시세조회 과부하"),
    (201, "OP_ERR_201", "전문작성 초기화 실패."),
    (202, "OP_ERR_202", "전문작성 입력값 오류."),
    (203, "OP_ERR_203", "데이터 없음."),
    (204, "OP_ERR_204", "조회가능한 종목수 초과. 한번에 조회 가능한 종목개수는 최대 100종목."),
    (205, "OP_ERR_205", "데이터 수신 실패"),
    (206, "OP_ERR_206", "조회가능한 FID수 초과. 한번에 조회 가능한 FID개수는 최대 100개."),
    (207, "OP_ERR_207", "실시간 해제오류"),
    (209, "OP_ERR_209", "시세조회제한"),
    (300, "OP_ERR_300", "입력값 오류"),
    (301, "OP_ERR_301", "계좌비밀번호 없음."),
    (302, "OP_ERR_302", "타인계좌 사용오류."),
    (303, "OP_ERR_303", "주문가격이 주문착오 금액기준 초과."),
    (304, "OP_ERR_304", "주문가격이 주문착오 금액기준 초과."),
    (305, "OP_ERR_305", "주문수량이 총발행주수의 1% 초과오류."),
    (306, "OP_ERR_306", "주문수량은 총발행주수의 3% 초과오류."),
    (307, "OP_ERR_307", "주문전송 실패"),
    (308, "OP_ERR_308", "주문전송 과부하"),
    (309, "OP_ERR_309", "주문수량 300계약 초과."),
    (310, "OP_ERR_310", "주문수량 500계약 초과."),
    (311, "OP_ERR_311", "주문전송제한 과부하"),
    (340, "OP_ERR_340", "계좌정보 없음."),
    (500, "OP_ERR_500", "종목코드 없음."),
]


def error_dictionary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ERROR_CODES, "code int, symbol string, message string")


def decode_errors(log: DataFrame, codes: DataFrame, code_col: str = "result_code") -> DataFrame:
    """Add ``symbol`` and ``message`` for ``abs(code_col)``; unknown codes give NULL.

    The dictionary has a fixed 37 rows, so broadcasting it is always safe.
    """
    d = F.broadcast(codes.select(F.col("code").alias("_abs"), "symbol", "message"))
    return log.join(d, F.abs(F.col(code_col)) == d["_abs"], "left").drop("_abs")


def apply_watchlist(df: DataFrame, codes, code_col: str = "stock_code") -> DataFrame:
    """Keep rows whose code is in the watchlist; an empty watchlist keeps all.

    ``codes`` is a list of codes or a one-column DataFrame.  The semi join
    lets Spark broadcast the list when it is small and shuffle otherwise.
    """
    if isinstance(codes, (list, tuple, set)):
        wanted = [c.strip() for c in codes if c and c.strip()]
        return df if not wanted else df.where(F.col(code_col).isin(wanted))
    w = codes.select(clean_text(codes.columns[0]).alias("_code")).where(F.col("_code") != "").distinct()
    if w.isEmpty():
        return df
    return df.join(w, df[code_col] == w["_code"], "left_semi")


def keep_by_prefix(df: DataFrame, name_col: str, prefixes: list[str], token: str) -> Column:
    """Name starts with one of ``prefixes`` and contains ``token`` (case-sensitive)."""
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | F.col(name_col).startswith(p)
    return starts & F.col(name_col).contains(token)
