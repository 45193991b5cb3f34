"""Build small fetch-log and region tables for tests. All pages, names and
hosts are made up for the tests."""

from __future__ import annotations

import datetime as dt

ROOT = "https://msk.test.example"
ROOT2 = "https://spb.test.example"

REGIONS = [("Moscow", ROOT, "Москва", True), ("St.Petersburg", ROOT2, "Санкт-Петербург", True)]


def regions_df(spark):
    return spark.createDataFrame(REGIONS, "region string, root_url string, city string, lists_complexes boolean")


def fetched_df(spark, rows):
    """rows: (page_id, url, minutes after a base time, status, html)."""
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    data = [(pid, url, base + dt.timedelta(minutes=m), status, html) for pid, url, m, status, html in rows]
    return spark.createDataFrame(
        data, "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
    )


def page(body: str) -> str:
    """Wrap a body the way the site does, with a head script holding tag-like
    text and an unclosed paragraph in an ad block."""
    return (
        '<!DOCTYPE html><html><head><meta charset="utf-8"><script>var tpl = "</p>";</script></head>'
        f'<body><b>Новые дома</b><div class="ad"><p>Реклама</div>{body}</body></html>'
    )


COMPLEX_DETAIL = page(
    """<h1> ЖК Север </h1>
<div id="parameters-block">
  <div class="name">Экспертный рейтинг</div>
  <div class="value"><a data-popup-text="Цена — 4&nbsp;из 5"></a></div>
  <div class="name">Народный рейтинг</div>
  <div class="value">
    <div class="criterion location"><div class="criterion_label">Расположение</div>
      <div class="star on"></div><div class="star on"></div></div>
    <div class="criterion project"><div class="criterion_label">Проект</div>
      <div class="star on"></div><div class="star off"></div></div>
    <div class="criterion risks"><div class="criterion_label">Риски</div>
      <div class="star on"></div><div class="star on off"></div></div>
    <div class="aggregate"><div class="star on"></div><div class="star on off"></div>
      <div class="count">12&nbsp;оценок</div></div>
  </div>
  <div class="name">Застройщик</div>
  <div class="value"><a class="link">Строй</a><span class="builder-rating-a">A</span></div>
  <div class="name">Адрес</div>
  <div class="value"><p>ул. Лесная, 5</p><a class="gps-link">55.80, 37.51</a></div>
  <div class="name">Метро</div>
  <div class="value"><a target="_blank">Сокол</a><a target="_blank">Аэропорт</a></div>
  <div class="name">Статус продаж</div><div class="value">В продаже</div>
  <div class="name">Квартиры</div><div class="value"><span class="spl">320</span> всего</div>
  <div class="name">Этажей</div><div class="value">12-17</div>
  <div class="name">Высота потолков</div><div class="value">2,7&nbsp;м</div>
  <div class="name">Тип проекта</div><div class="value">Монолит</div>
  <div class="name">Парковка</div><div class="value">Есть</div>
  <div class="name">Класс</div><div class="value">Комфорт</div>
  <div class="card-info deadline"><div class="title"><span>Срок сдачи</span><span>Сдан</span></div></div>
</div>
<div class="card-info description"><p>Рядом парк.</p><p>Есть школа.</p></div>"""
)

FLAT_DETAIL = page(
    """<div id="info-about">
  <div class="name">Адрес</div><div class="value"><a>Москва</a><a>ул. Лесная, 5</a></div>
  <div class="name">Метро</div><div class="value"><a>Сокол</a><span>10 мин</span><i>пешком</i></div>
  <div class="name">Цена</div><div class="value">5 400 000 руб.&#10;&#9;(120 000 руб./м²)</div>
  <div class="name">Срок сдачи</div><div class="value">4 кв. 2019</div>
  <div class="name">Комплекс</div><div class="value"><a href="/zhk/1-obj/">ЖК Север</a></div>
</div>
<div id="bottom-text"><p>Светлая квартира</p><p>ЖК Green Park</p></div>
<div class="card-info gkh_house_info">
  <div class="field_header">Лифтов</div><div class="field_value"> 2 </div>
</div>"""
)

FLATS_LISTING = page(
    """<span class="count">7</span><span class="count">1 200</span>
<a class="title bind-click" href="/flats/1/">One</a>
<a class="title" href="/ad/">Ad</a>
<a class="title bind-click" href="/flats/2/">Two</a>"""
)

COMPLEX_LISTING = page(
    """<div class="nwb-list-item"><div class="nwb-list-item__title">No link</div>
  <span class="badge badge-black-list button spl"></span></div>
<div class="nwb-list-item"><div class="nwb-list-item__title"><a href=" /zhk/1-obj/ "> ЖК Север </a></div>
  <span class="badge badge-white-list button spl"></span></div>
<div class="page">1</div><div class="page">2</div><div class="page">14</div>"""
)
